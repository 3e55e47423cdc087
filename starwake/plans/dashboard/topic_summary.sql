SELECT
    topic_reclassified,
    count(name) AS repos,
    sum(growth_pct::DECIMAL(24, 2))::DOUBLE / nullif(count(growth_pct), 0) AS avg_growth_pct,
    coalesce(sum(current_stars), 0)::BIGINT AS total_stars
FROM $attach_labels
WHERE topic_reclassified IS NOT NULL
GROUP BY topic_reclassified
