SELECT
    max(t.last_updated) AS last_updated,
    strftime(max(t.last_updated), '%Y-%m-%d %H:%M') AS data_last_updated
FROM $repo_trends t
