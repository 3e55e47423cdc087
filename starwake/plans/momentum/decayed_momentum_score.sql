WITH aged AS (
    SELECT *, (epoch_us(max(start_date) OVER ()) - epoch_us(start_date)) / 86400e6 AS age
    FROM $star_series
)
SELECT
    repo_id,
    last(name ORDER BY start_date) AS name,
    last(topic ORDER BY start_date) AS topic,
    last(stars ORDER BY start_date) AS stars,
    coalesce(sum(star_change * pow(0.5, age / 7) ORDER BY start_date), 0) AS score
FROM aged
GROUP BY repo_id
