SELECT
    q.lookup_id, q.repo_id, q.as_of,
    v.repo_id IS NOT NULL AS found,
    v.name, v.description, v.language, v.stars, v.topic, v.dbt_valid_from
FROM history_lookups q
LEFT JOIN repo_history_snapshot v ON v.repo_id = q.repo_id
    AND v.dbt_valid_from <= q.as_of AND coalesce(v.dbt_valid_to, 'infinity') > q.as_of
QUALIFY row_number() OVER (PARTITION BY q.lookup_id ORDER BY v.dbt_valid_from DESC) = 1
