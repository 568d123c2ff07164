SELECT id_obs, to_json(struct_pack(localisation, remarque_obs, effectif))::VARCHAR AS notes FROM sightings
