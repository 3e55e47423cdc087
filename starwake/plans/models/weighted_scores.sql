SELECT * EXCLUDE (topic_reclassified) FROM $repo_classification
