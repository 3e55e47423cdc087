SELECT repo_id, name, description, language, stars, topic, dbt_valid_from, dbt_valid_to
FROM repo_history_snapshot
WHERE dbt_valid_from <= TIMESTAMP '2024-02-01'
    AND coalesce(dbt_valid_to, 'infinity') > TIMESTAMP '2024-02-01'
QUALIFY dbt_valid_from = max(dbt_valid_from) OVER (PARTITION BY repo_id)
