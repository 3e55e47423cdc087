WITH gains AS (
    SELECT week_start, topic_reclassified, sum(star_change) AS gain
    FROM (SELECT *, $keyword_label.topic_reclassified AS topic_reclassified FROM $star_series)
    WHERE star_change IS NOT NULL
    GROUP BY week_start, topic_reclassified, repo_id
)
SELECT
    week_start,
    topic_reclassified,
    sum(gain)::BIGINT AS star_gain,
    count(*) AS changed_repos,
    count(*) FILTER (gain > 0) AS growing_repos
FROM gains
GROUP BY week_start, topic_reclassified
