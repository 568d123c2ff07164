WITH coverage AS (
    SELECT jdd_id, list(DISTINCT concat_ws(' ', cd_ref, floor(x / 10000)::BIGINT, floor(y / 10000)::BIGINT)) AS items
    FROM point_observations WHERE jdd_id IS NOT NULL AND cd_ref IS NOT NULL
    GROUP BY ALL
)
SELECT a.jdd_id AS jdd_a, b.jdd_id AS jdd_b, len(a.items) AS n_a, len(b.items) AS n_b,
    list_unique(a.items || b.items)::BIGINT AS n_union, n_a + n_b - n_union AS n_shared
FROM coverage a JOIN coverage b ON a.jdd_id < b.jdd_id
