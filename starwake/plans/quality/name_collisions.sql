SELECT
    v.name,
    count(DISTINCT (v.repo_id, v.dbt_valid_from)) AS trend_rows,
    count(DISTINCT s.repo_id) AS staged_repos,
    count(*) AS board_rows,
    count(*) FILTER (v.repo_id <> s.repo_id) AS foreign_rows,
    (sum(coalesce(v.stars, 0)) // staged_repos * (staged_repos - 1))::BIGINT AS extra_stars
FROM $versions v
JOIN staging_cleaned s ON s.name IS NOT DISTINCT FROM v.name
GROUP BY v.name
HAVING foreign_rows > 0
