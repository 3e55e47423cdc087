SELECT repo_id, name, judged.*
FROM (SELECT *, $keyword_label AS judged FROM staging_cleaned)
