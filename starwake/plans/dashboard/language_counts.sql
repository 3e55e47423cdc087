SELECT language, topic, count(*) AS repo_count
FROM repo_history
WHERE is_current AND language IS NOT NULL
GROUP BY language, topic
