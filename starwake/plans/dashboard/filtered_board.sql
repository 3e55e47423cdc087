-- Each board row once for every category filter that shows it.
SELECT *
FROM (SELECT unnest(['ALL', topic_reclassified]) AS category_filter, * FROM $attach_labels)
WHERE category_filter IS NOT NULL
