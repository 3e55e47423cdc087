SELECT h.* REPLACE (coalesce(nullif(s.name, ''), h.name) AS name)
FROM repo_history h
LEFT JOIN staging_cleaned s ON s.repo_id = h.repo_id AND h.is_current AND s.loaded_at > h.start_date
