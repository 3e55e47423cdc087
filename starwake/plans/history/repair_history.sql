WITH changes AS (
    SELECT * FROM repo_history
    QUALIFY (stars, description, language, topic) IS DISTINCT FROM
        lag((stars, description, language, topic)) OVER (PARTITION BY repo_id ORDER BY start_date)
)
SELECT * REPLACE (
    $tracked_fingerprint AS fingerprint,
    lead(start_date) OVER timeline AS end_date,
    lead(start_date) OVER timeline IS NULL AS is_current
)
FROM changes
WINDOW timeline AS (PARTITION BY repo_id ORDER BY start_date)
