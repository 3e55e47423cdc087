SELECT repo_id, name, stars, dbt_valid_from
FROM repo_history_snapshot
SEMI JOIN $top_by_stars leaders USING (name)
