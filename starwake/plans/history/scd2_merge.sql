WITH staged AS (
    SELECT s.* FROM staging_cleaned s
    ANTI JOIN repo_history h ON h.repo_id = s.repo_id AND h.start_date >= s.loaded_at
),
expired AS (
    SELECT h.* REPLACE (
        coalesce(s.loaded_at, h.end_date) AS end_date,
        h.is_current AND s.repo_id IS NULL AS is_current
    )
    FROM repo_history h
    LEFT JOIN staged s ON s.repo_id = h.repo_id AND h.is_current AND s.fingerprint <> h.fingerprint
)
SELECT * FROM expired
UNION ALL
SELECT *, NULL, true FROM staged
WHERE repo_id NOT IN (SELECT repo_id FROM expired WHERE is_current)
