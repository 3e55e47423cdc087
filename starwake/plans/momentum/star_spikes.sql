WITH series AS $star_series,
judged AS (
    SELECT repo_id, start_date, name, stars, star_change, (
        SELECT coalesce(sum(abs(e.star_change)), 0)::BIGINT FROM series e
        WHERE e.repo_id = c.repo_id
            AND e.start_date < c.start_date AND e.start_date >= c.start_date - INTERVAL 336 HOURS
    ) AS baseline
    FROM series c
)
SELECT *, if(star_change > 0, 'surge', 'plunge') AS kind
FROM judged
WHERE abs(star_change) >= 20 AND abs(star_change) > baseline
