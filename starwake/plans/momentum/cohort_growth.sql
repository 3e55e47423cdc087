WITH series AS $star_series,
member_weeks AS (
    SELECT
        repo_id,
        min(week_start) AS cohort_week,
        unnest(generate_series(cohort_week, (SELECT max(week_start) FROM series), INTERVAL 7 DAYS))
            ::DATE AS monday
    FROM series
    GROUP BY repo_id
),
gains AS (
    SELECT cohort_week, monday, coalesce(sum(star_change), 0) AS gain
    FROM member_weeks m
    LEFT JOIN series s ON s.repo_id = m.repo_id AND s.week_start = m.monday
    GROUP BY m.repo_id, cohort_week, monday
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INT AS age_weeks,
    count(*) AS repos,
    count(*) FILTER (gain > 0) AS growing_repos,
    sum(gain)::BIGINT AS week_gain,
    sum(sum(gain)) OVER (PARTITION BY cohort_week ORDER BY monday)::BIGINT AS cumulative_gain
FROM gains
GROUP BY cohort_week, monday
