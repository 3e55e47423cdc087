SELECT
    topic_reclassified AS category,
    repos,
    100 * repos / nullif(sum(repos) OVER (), 0) AS share_pct
FROM $topic_summary
