SELECT repo_id, stars AS prev_stars
FROM repo_history_snapshot
WHERE dbt_valid_to IS NOT NULL
QUALIFY dbt_valid_from = max(dbt_valid_from) OVER (PARTITION BY repo_id)
