WITH states AS (
    SELECT side, repo_id, name, topic, stars
    FROM (VALUES ('start', TIMESTAMP '2024-04-22'), ('end', TIMESTAMP '2024-04-29')) t(side, moment)
    JOIN repo_history_snapshot
        ON dbt_valid_from <= moment AND coalesce(dbt_valid_to, 'infinity') > moment
    QUALIFY dbt_valid_from = max(dbt_valid_from) OVER (PARTITION BY side, repo_id)
),
compared AS (
    SELECT e.*, s.stars AS prev_stars, e.stars - s.stars AS star_growth
    FROM states e LEFT JOIN states s ON s.repo_id = e.repo_id AND s.side = 'start'
    WHERE e.side = 'end'
)
SELECT
    repo_id, name, topic,
    prev_stars AS start_stars,
    stars AS end_stars,
    star_growth,
    $rounded_growth AS growth_pct,
    row_number() OVER (ORDER BY star_growth DESC NULLS LAST, repo_id) AS place
FROM compared
