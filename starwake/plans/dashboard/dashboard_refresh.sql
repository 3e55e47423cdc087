SELECT
    k.*,
    m.name AS top_name,
    m.star_growth AS top_star_growth,
    m.growth_pct AS top_growth_pct,
    (SELECT f.data_last_updated FROM $freshness f) AS data_last_updated
FROM $kpis k
LEFT JOIN $top_mover m USING (category_filter)
