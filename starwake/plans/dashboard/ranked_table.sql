SELECT
    category_filter,
    row_number() OVER (
        PARTITION BY category_filter
        ORDER BY star_growth DESC NULLS LAST, repo_id, last_updated, topic_reclassified
    ) AS place,
    repo_id,
    name AS repo,
    topic_reclassified AS category,
    current_stars AS stars,
    star_growth, growth_pct, last_updated
FROM $filtered_board
