SELECT repo_id, name, description, language, stars, topic, fingerprint, start_date AS loaded_at
FROM repo_history
WHERE is_current
QUALIFY start_date = max(start_date) OVER (PARTITION BY repo_id)
