WITH late AS (
    SELECT repo_id, name, description, language, stars, topic, fingerprint, run_ts AS start_date
    FROM $dedupe_observations o
    WHERE run_ts <= (SELECT max(start_date) FROM repo_history) AND NOT EXISTS (
        SELECT 1 FROM repo_history h WHERE h.repo_id = o.repo_id AND h.start_date = o.run_ts
    )
),
entries AS (
    SELECT * FROM late
    UNION ALL
    SELECT * EXCLUDE (end_date, is_current) FROM repo_history SEMI JOIN late USING (repo_id)
),
changes AS (
    SELECT * FROM entries
    QUALIFY (stars, description, language, topic) IS DISTINCT FROM
        lag((stars, description, language, topic)) OVER (PARTITION BY repo_id ORDER BY start_date)
)
SELECT * FROM repo_history ANTI JOIN late USING (repo_id)
UNION ALL
SELECT
    *,
    lead(start_date) OVER (PARTITION BY repo_id ORDER BY start_date) AS end_date,
    end_date IS NULL
FROM changes
