"""DuckDB SQL reference implementations of some of the ``queries``, written to be easy to verify rather than fast."""

COPIED_WORDS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
listed AS (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER fifty AS run FROM listed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
copied AS (SELECT doc_id, i FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, i + step AS i FROM copied, range(50) r(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
    FROM listed ANTI JOIN removed USING (doc_id, i) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        t(is_item, id, text)
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, i, size, array_to_string(words[i:i + size - 1], ' ') AS run
    FROM texts, sizes, range(1, len(words) - size + 2) r(i)
    WHERE NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.i, own.i + own.size)) AS i
    FROM windows own JOIN windows item USING (run) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, n_words
"""

# The columns of `rule_verdicts` that do not depend on learned cutoffs.
TEXT_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
listed AS (SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run FROM listed
    WINDOW own AS (PARTITION BY doc_id ORDER BY i)
),
repeats AS (SELECT doc_id, i FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
repeated AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeats, range(3) r(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], '')
        AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
