WITH open_state AS (
    SELECT * FROM $versions
    QUALIFY dbt_valid_from = max(dbt_valid_from) OVER (PARTITION BY repo_id)
)
SELECT
    r.repo_id,
    CASE
        WHEN h.repo_id IS NULL AND s.repo_id IS NULL THEN 'neither'
        WHEN s.repo_id IS NULL THEN 'history_only'
        WHEN h.repo_id IS NULL THEN 'snapshot_only'
        WHEN (h.stars, h.description, h.language, h.topic)
            IS DISTINCT FROM (s.stars, s.description, s.language, s.topic) THEN 'differs'
        ELSE 'equal'
    END AS status,
    (SELECT count(*) FROM repo_history v WHERE v.repo_id = r.repo_id) AS history_versions,
    (SELECT count(*) FROM repo_history_snapshot v WHERE v.repo_id = r.repo_id) AS snapshot_versions,
    (
        SELECT count(*) FROM repo_history v
        ANTI JOIN repo_history_snapshot t ON t.repo_id = v.repo_id AND t.loaded_at = v.start_date
        WHERE v.repo_id = r.repo_id
    ) AS missed_versions
FROM (SELECT repo_id FROM repo_history UNION SELECT repo_id FROM repo_history_snapshot) r
LEFT JOIN $current_rows h ON h.repo_id = r.repo_id
LEFT JOIN open_state s ON s.repo_id = r.repo_id
