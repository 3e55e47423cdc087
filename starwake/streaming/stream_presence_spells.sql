WITH sightings AS (
    SELECT
        *,
        run_ts > lag(run_ts) OVER (PARTITION BY repo_id ORDER BY run_ts) + INTERVAL 60 HOURS
            AS returns
    FROM (SELECT DISTINCT repo_id, run_ts FROM $parse_raw)
),
numbered AS (
    SELECT *, count(*) FILTER (returns) OVER (PARTITION BY repo_id ORDER BY run_ts) AS spell
    FROM sightings
)
SELECT repo_id, min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS runs
FROM numbered
GROUP BY repo_id, spell
