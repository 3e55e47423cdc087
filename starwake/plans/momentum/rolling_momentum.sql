WITH changes AS (SELECT * FROM $star_series WHERE star_change IS NOT NULL),
aged AS (
    SELECT c.repo_id, c.start_date, c.stars, e.star_change, c.start_date - e.start_date AS age
    FROM changes c JOIN changes e ON e.repo_id = c.repo_id AND e.start_date <= c.start_date
)
SELECT
    repo_id, start_date, stars,
    sum(if(age < INTERVAL 7 DAYS, star_change, 0))::BIGINT AS gain_7d,
    sum(if(age >= INTERVAL 7 DAYS AND age < INTERVAL 14 DAYS, star_change, 0))::BIGINT
        AS prior_gain_7d,
    sum(if(age < INTERVAL 28 DAYS, star_change, 0))::BIGINT AS gain_28d,
    gain_7d - prior_gain_7d AS acceleration
FROM aged
GROUP BY repo_id, start_date, stars
