SELECT t.* EXCLUDE (topic), c.repo_id AS label_repo_id, topic_reclassified, de_score, ai_score
FROM $repo_trends t
LEFT JOIN $repo_classification c ON c.name IS NOT DISTINCT FROM t.name
