WITH sources AS (
    SELECT *, TIMESTAMP '2024-05-01' AS taken_at
    FROM $current_rows
    WHERE repo_id NOT IN (
        SELECT repo_id FROM repo_history_snapshot WHERE dbt_valid_from >= TIMESTAMP '2024-05-01'
    )
),
expired AS (
    SELECT v.* REPLACE (coalesce(v.dbt_valid_to, s.taken_at) AS dbt_valid_to)
    FROM repo_history_snapshot v
    LEFT JOIN sources s ON s.repo_id = v.repo_id
        AND (s.stars, s.description, s.language, s.topic)
            IS DISTINCT FROM (v.stars, v.description, v.language, v.topic)
)
SELECT * FROM expired
UNION ALL
SELECT *, NULL FROM sources
WHERE repo_id NOT IN (SELECT repo_id FROM expired WHERE dbt_valid_to IS NULL)
