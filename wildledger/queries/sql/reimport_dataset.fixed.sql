SELECT identifiant_origine, cle_obs, reused_id, modified, transformed,
    if(diffusable, NULL, TIMESTAMPTZ '2025-02-01 00:00:00+00') AS sensi_date_attribution
FROM loaded
