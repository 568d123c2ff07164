FROM id_ledger WHERE jdd_id IS DISTINCT FROM 'main'
UNION ALL BY NAME
SELECT jdd_id, COLUMNS('^identifiant_|^dee_date_') FROM main_observations
