SELECT jdd_id, identifiant_origine, identifiant_permanent, COLUMNS('^dee_date_') FROM observations
