SELECT
    category_filter,
    format('{:,}', h.total_stars) AS total_stars,
    format('{:.2f}%', h.avg_growth_pct) AS avg_growth_pct,
    top_name,
    if(h.top_star_growth < 0, '-', '+') || format('{:,}', abs(h.top_star_growth))
        AS top_star_growth,
    format('{:.2f}%', h.top_growth_pct) AS top_growth_pct
FROM $dashboard_refresh h
