SELECT source_id, mail,
    CASE WHEN EXISTS (FROM people WHERE people.mail = n.mail) THEN 'clash_stored'
        WHEN EXISTS (FROM newcomers rival
            WHERE rival.mail = n.mail AND rival.source_id < n.source_id) THEN 'clash_batch'
        ELSE 'inserted' END AS outcome
FROM newcomers n
