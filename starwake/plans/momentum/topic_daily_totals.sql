SELECT
    report_date,
    topic,
    count(*) AS repos,
    coalesce(sum(stars), 0)::BIGINT AS total_stars,
    count(*) FILTER (report_date = first_day) AS new_repos
FROM $daily_states
GROUP BY report_date, topic
