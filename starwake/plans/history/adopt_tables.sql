WITH adopted AS (
    SELECT 'staging_cleaned' AS source_table, loaded_at AS row_ts, true AS live, *
    FROM staging_cleaned
    UNION ALL BY NAME
    SELECT 'repo_history' AS source_table, start_date AS row_ts, is_current AS live, *
    FROM repo_history
    UNION ALL BY NAME
    SELECT
        'repo_history_snapshot' AS source_table,
        dbt_valid_from AS row_ts,
        dbt_valid_to IS NULL AS live,
        *
    FROM repo_history_snapshot
)
SELECT
    source_table,
    row_ts::DATE AS row_date,
    count(*) AS stored_rows,
    count(DISTINCT repo_id) AS repos,
    count(*) FILTER (live) AS live_rows,
    coalesce(sum(stars), 0)::BIGINT AS total_stars,
    sum(strlen(concat(name, description, language, topic, fingerprint)))::BIGINT AS text_bytes
FROM adopted
GROUP BY source_table, row_date
