SELECT
    category_filter,
    count(repo_id) AS repos,
    coalesce(sum(current_stars), 0)::BIGINT AS total_stars,
    sum(growth_pct::DECIMAL(24, 2))::DOUBLE / nullif(count(growth_pct), 0) AS avg_growth_pct
FROM (VALUES ('ALL'), ('DE'), ('AI'), ('OTHER')) f(category_filter)
LEFT JOIN $filtered_board b USING (category_filter)
GROUP BY category_filter
