SELECT repo_id, report_date, stars, stars - prev_stars AS star_growth, $rounded_growth AS growth_pct
FROM (
    SELECT *, lag(stars) OVER (PARTITION BY repo_id ORDER BY report_date) AS prev_stars
    FROM $daily_states
)
