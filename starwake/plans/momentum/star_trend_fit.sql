WITH points AS (
    SELECT
        repo_id,
        (epoch_us(start_date) - epoch_us(min(start_date) OVER (PARTITION BY repo_id))) / 86400e6
            AS x,
        stars - min(stars) OVER (PARTITION BY repo_id) AS y
    FROM $star_series
)
SELECT
    repo_id,
    count(*) AS versions,
    covar_pop(y, x) / var_pop(x) AS stars_per_day,
    if(max(y) > 0, corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY repo_id
HAVING count(*) >= 3
