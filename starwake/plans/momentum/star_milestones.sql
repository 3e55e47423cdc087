SELECT
    repo_id,
    milestone::BIGINT AS milestone,
    start_date AS reached_at,
    stars,
    date_diff('day', tracked_since::DATE, start_date::DATE)::INT AS days_tracked
FROM (
    SELECT
        *,
        first_value(stars) OVER timeline AS first_stars,
        first_value(start_date) OVER timeline AS tracked_since
    FROM $star_series
    WINDOW timeline AS (PARTITION BY repo_id ORDER BY start_date)
)
JOIN (VALUES (10), (100), (1000), (10000), (100000)) m(milestone)
    ON first_stars < milestone AND stars >= milestone
QUALIFY start_date = min(start_date) OVER (PARTITION BY repo_id, milestone)
