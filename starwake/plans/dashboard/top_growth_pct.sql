SELECT
    category_filter,
    row_number() OVER (
        PARTITION BY category_filter ORDER BY growth_pct DESC NULLS LAST, repo_id, last_updated
    )::INT AS place,
    repo_id, name, current_stars, star_growth, growth_pct
FROM $filtered_board
QUALIFY place <= 10
