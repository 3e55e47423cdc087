WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT
        is_item,
        id,
        regexp_extract_all($ascii_lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM split),
windows AS (
    SELECT id AS item_id, words[place:place + 12] AS phrase
    FROM places
    WHERE is_item AND (place = 1 OR place + 12 <= len(words))
),
phrases AS (
    SELECT id, place, words[place:place + width - 1] AS phrase
    FROM places, (SELECT DISTINCT len(phrase) AS width FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS word
    FROM phrases
    JOIN windows USING (phrase)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split
LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
