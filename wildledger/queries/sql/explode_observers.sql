SELECT id_obs, position, source_id AS id_personne FROM listed_observers
