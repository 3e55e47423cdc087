SELECT
    category_filter,
    row_number() OVER (PARTITION BY category_filter ORDER BY count(*) DESC, language)::INT AS place,
    language,
    count(*) AS repo_count
FROM (VALUES ('ALL'), ('DE'), ('AI'), ('OTHER')) f(category_filter)
JOIN repo_history ON category_filter IN ('ALL', topic)
WHERE is_current AND language IS NOT NULL
GROUP BY category_filter, language
QUALIFY place <= 10
