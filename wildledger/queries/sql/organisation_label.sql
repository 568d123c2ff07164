SELECT organisme, count(*) AS n_accounts FROM accounts WHERE has_organisation GROUP BY ALL
