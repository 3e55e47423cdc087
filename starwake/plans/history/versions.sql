SELECT * FROM repo_history_snapshot WHERE dbt_valid_to IS NULL
