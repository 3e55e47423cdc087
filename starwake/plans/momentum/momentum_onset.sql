WITH series AS (
    SELECT
        repo_id,
        dbt_valid_from,
        stars - lag(stars) OVER (PARTITION BY repo_id ORDER BY dbt_valid_from) AS star_change
    FROM repo_history_snapshot
    WHERE stars IS NOT NULL
)
SELECT repo_id, min(dbt_valid_from) AS since, count(*) AS steps, sum(star_change)::BIGINT AS gain
FROM series rise
WHERE star_change > 0 AND NOT EXISTS (
    SELECT 1 FROM series fall
    WHERE fall.repo_id = rise.repo_id
        AND fall.star_change < 0 AND fall.dbt_valid_from > rise.dbt_valid_from
)
GROUP BY repo_id
