SELECT *, CAST(NULL AS DATE) AS date_maj FROM people
