WITH weeks AS (
    SELECT *, sum(star_change) OVER (PARTITION BY repo_id, week_start)::BIGINT AS star_gain
    FROM $star_series
    QUALIFY start_date = max(start_date) OVER (PARTITION BY repo_id, week_start)
)
SELECT
    week_start,
    topic,
    row_number() OVER (PARTITION BY week_start, topic ORDER BY star_gain DESC, repo_id)::INT
        AS place,
    repo_id, name, star_gain,
    stars AS end_stars
FROM weeks
WHERE star_gain > 0
QUALIFY place <= 10
