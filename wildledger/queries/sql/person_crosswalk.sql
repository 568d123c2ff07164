SELECT source_id, target_id FROM name_matches
