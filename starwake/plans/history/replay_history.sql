WITH changes AS (
    SELECT * FROM $dedupe_observations
    QUALIFY fingerprint IS DISTINCT FROM
        lag(fingerprint) OVER (PARTITION BY repo_id ORDER BY run_ts)
)
SELECT
    repo_id, name, description, language, stars, topic, fingerprint,
    run_ts AS start_date,
    lead(run_ts) OVER (PARTITION BY repo_id ORDER BY run_ts) AS end_date,
    end_date IS NULL AS is_current
FROM changes
