WITH attributes AS (
    SELECT
        repo_id,
        start_date AS changed_at,
        unnest(['name', 'description', 'language', 'stars', 'topic']) AS attribute,
        unnest([name, description, language, stars::VARCHAR, topic]) AS new_value
    FROM repo_history
)
SELECT repo_id, changed_at, attribute, lag(new_value) OVER timeline AS old_value, new_value
FROM attributes
WINDOW timeline AS (PARTITION BY repo_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
