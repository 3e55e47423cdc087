-- Each repository's latest version at the end of every day since it was first seen.
WITH days AS (
    SELECT
        repo_id,
        min(start_date)::DATE AS first_day,
        unnest(generate_series(
            first_day, (SELECT max(start_date)::DATE FROM repo_history), INTERVAL 1 DAY
        ))::DATE AS report_date
    FROM repo_history
    GROUP BY repo_id
)
SELECT d.*, h.stars, h.topic, h.language
FROM days d
ASOF JOIN repo_history h ON h.repo_id = d.repo_id AND h.start_date < d.report_date + INTERVAL 1 DAY
