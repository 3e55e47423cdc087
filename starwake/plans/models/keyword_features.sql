SELECT repo_id, name, description, language, topic, flags.*
FROM (SELECT *, $keyword_flags AS flags FROM staging_cleaned)
