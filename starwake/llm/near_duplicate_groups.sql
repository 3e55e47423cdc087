WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all($ascii_lowered, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a
    JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON r.other_id = l.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    component_id = doc_id AS keep
FROM reached
GROUP BY doc_id
