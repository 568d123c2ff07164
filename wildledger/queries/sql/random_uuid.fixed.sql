SELECT identifiant_origine FROM identified_sightings WHERE reused_id IS NULL
