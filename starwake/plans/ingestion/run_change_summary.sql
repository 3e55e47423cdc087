WITH observed AS (
    SELECT
        *,
        lag(fingerprint) OVER timeline AS fingerprint_before,
        lag(name) OVER timeline AS name_before
    FROM $dedupe_observations
    WINDOW timeline AS (PARTITION BY repo_id ORDER BY run_ts)
),
runs AS (
    SELECT
        run_ts,
        count(*) AS observed,
        count(*) FILTER (fingerprint_before IS NULL) AS new_repos,
        count(*) FILTER (fingerprint_before <> fingerprint) AS changed,
        count(*) FILTER (fingerprint_before = fingerprint) AS unchanged,
        count(*) FILTER (fingerprint_before = fingerprint AND name IS DISTINCT FROM name_before)
            AS renamed_only,
        lag(run_ts) OVER (ORDER BY run_ts) AS run_before
    FROM observed
    GROUP BY run_ts
)
SELECT * EXCLUDE (run_before), (
    SELECT count(*) FROM observed o
    WHERE o.run_ts = r.run_before AND NOT EXISTS (
        SELECT 1 FROM observed n WHERE n.run_ts = r.run_ts AND n.repo_id = o.repo_id
    )
) AS missing
FROM runs r
