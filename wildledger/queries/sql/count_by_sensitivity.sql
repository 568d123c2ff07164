SELECT sensi_niveau, count(*) AS nb FROM observations GROUP BY ALL
