SELECT
    repo_id, name, description, language, stars, topic,
    $keyword_label.topic_reclassified AS topic_reclassified,
    first_seen,
    run_ts AS last_seen
FROM (
    SELECT *, min(run_ts) OVER (PARTITION BY repo_id) AS first_seen
    FROM $parse_raw
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY run_ts DESC, seq) = 1
)
