-- The growth mart over a relation named snapshot, which the enclosing query defines.
SELECT
    repo_id, name, topic,
    stars AS current_stars,
    prev_stars,
    stars - prev_stars AS star_growth,
    $rounded_growth AS growth_pct,
    dbt_valid_from AS last_updated
FROM (
    SELECT *, (
        SELECT c.stars FROM snapshot c
        WHERE c.repo_id = o.repo_id AND c.dbt_valid_to IS NOT NULL
        ORDER BY c.dbt_valid_from DESC
        LIMIT 1
    ) AS prev_stars
    FROM snapshot o
    WHERE dbt_valid_to IS NULL
)
