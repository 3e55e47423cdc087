WITH hits AS (SELECT repo_id, run_ts FROM $parse_raw),
activity AS (
    SELECT repo_id, max(run_ts) AS last_active
    FROM (SELECT * FROM hits UNION ALL SELECT repo_id, start_date FROM repo_history)
    GROUP BY repo_id
),
judged AS (
    SELECT h.*, last_active, (SELECT max(run_ts) FROM hits) AS latest_run
    FROM repo_history h JOIN activity USING (repo_id)
)
SELECT * EXCLUDE (last_active, latest_run, retires) REPLACE (
    if(retires, latest_run, end_date) AS end_date, if(retires, false, is_current) AS is_current
)
FROM (
    SELECT *, is_current AND last_active <= latest_run - INTERVAL 168 HOURS AS retires FROM judged
)
