SELECT identifiant_origine, cle_obs, reused_id, 1::BIGINT AS n_ledger_rows, transformed FROM loaded
