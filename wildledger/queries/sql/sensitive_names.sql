SELECT nom_cite FROM observations GROUP BY ALL HAVING bool_or(sensi_niveau = '4')
