SELECT * FROM src_sightings
