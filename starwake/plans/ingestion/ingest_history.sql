WITH pending AS (
    SELECT *, lag(fingerprint) OVER (PARTITION BY repo_id ORDER BY run_ts) AS before
    FROM $dedupe_observations
    WHERE run_ts > (SELECT coalesce(max(start_date), '-infinity') FROM repo_history)
),
versions AS (
    SELECT * FROM repo_history
    UNION ALL
    SELECT repo_id, name, description, language, stars, topic, fingerprint, run_ts, NULL, true
    FROM pending p
    WHERE before <> fingerprint OR before IS NULL AND NOT EXISTS (
        SELECT 1 FROM repo_history h
        WHERE h.is_current AND h.repo_id = p.repo_id AND h.fingerprint = p.fingerprint
    )
),
expiring AS (
    SELECT *, (
        SELECT min(run_ts) FROM pending p
        WHERE v.is_current AND p.repo_id = v.repo_id
            AND p.run_ts > v.start_date AND p.fingerprint <> v.fingerprint
    ) AS expiry
    FROM versions v
)
SELECT * EXCLUDE (expiry)
    REPLACE (coalesce(expiry, end_date) AS end_date, is_current AND expiry IS NULL AS is_current)
FROM expiring
