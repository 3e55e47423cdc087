WITH kept AS (
    SELECT
        *,
        start_date = max(start_date) OVER (PARTITION BY repo_id)
            AND end_date > TIMESTAMP '2024-04-01' AS reopens
    FROM repo_history
    WHERE start_date <= TIMESTAMP '2024-04-01'
)
SELECT * EXCLUDE (reopens)
    REPLACE (if(reopens, NULL, end_date) AS end_date, if(reopens, true, is_current) AS is_current)
FROM kept
