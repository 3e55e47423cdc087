-- The history rows with known stars, each with its change; null for a repository's first.
SELECT
    *,
    stars - lag(stars) OVER (PARTITION BY repo_id ORDER BY start_date) AS star_change,
    date_trunc('week', start_date)::DATE AS week_start
FROM repo_history
WHERE stars IS NOT NULL
