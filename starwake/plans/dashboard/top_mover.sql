SELECT category_filter, repo_id, repo AS name, star_growth, growth_pct
FROM $ranked_table
WHERE place = 1
