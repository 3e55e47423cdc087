WITH checked AS (
    SELECT 'staging_cleaned' AS source_table, loaded_at AS row_ts, * FROM staging_cleaned
    UNION ALL BY NAME
    SELECT 'repo_history' AS source_table, start_date AS row_ts, * FROM repo_history
    UNION ALL BY NAME
    SELECT 'repo_history_snapshot' AS source_table, dbt_valid_from AS row_ts, *
    FROM repo_history_snapshot
),
findings AS (
    SELECT source_table, repo_id, row_ts, unnest([
        CASE WHEN name IS NULL OR name = '' THEN 'missing_name' END,
        CASE WHEN stars IS NULL THEN 'missing_stars' END,
        CASE WHEN stars < 0 THEN 'negative_stars' END,
        CASE WHEN topic IS NULL OR topic NOT IN ('DE', 'AI', 'OTHER') THEN 'unknown_topic' END,
        CASE WHEN fingerprint <> $tracked_fingerprint THEN 'wrong_fingerprint' END
    ]) AS problem
    FROM checked
)
SELECT * FROM findings WHERE problem IS NOT NULL
