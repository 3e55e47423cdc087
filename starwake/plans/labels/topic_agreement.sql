SELECT
    topic,
    topic_reclassified,
    count(*) AS repos,
    coalesce(sum(stars), 0)::BIGINT AS total_stars,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share_pct,
    topic IS NOT DISTINCT FROM topic_reclassified AS agrees
FROM staging_cleaned
JOIN $repo_classification c USING (repo_id)
GROUP BY topic, topic_reclassified
