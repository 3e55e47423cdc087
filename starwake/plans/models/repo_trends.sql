WITH snapshot AS (SELECT * FROM repo_history_snapshot)
SELECT * FROM $trends_of_snapshot
