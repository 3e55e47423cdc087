WITH members AS (
    SELECT *, run_ts::DATE AS report_date
    FROM $parse_raw
    QUALIFY row_number() OVER (PARTITION BY repo_id, report_date ORDER BY run_ts DESC, seq) = 1
)
SELECT
    report_date,
    topic_reclassified,
    count(*) AS repos,
    coalesce(sum(stars), 0)::BIGINT AS total_stars
FROM (SELECT *, $keyword_label.topic_reclassified AS topic_reclassified FROM members)
GROUP BY report_date, topic_reclassified
