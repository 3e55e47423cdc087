-- Each repository's latest hand review that names a category.
SELECT repo_id, label AS verdict, reviewed_at
FROM topic_reviews
WHERE label IN ('DE', 'AI', 'OTHER')
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY reviewed_at DESC, review_id DESC) = 1
