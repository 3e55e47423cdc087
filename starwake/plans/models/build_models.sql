WITH snapshot AS $scd2_snapshot
SELECT t.*, de_score, ai_score, topic_reclassified
FROM $trends_of_snapshot t
LEFT JOIN $repo_classification c USING (repo_id)
