WITH month_ends AS (
    SELECT *, date_trunc('month', report_date)::DATE AS month_start
    FROM $daily_states
    QUALIFY report_date = max(report_date) OVER (PARTITION BY month_start)
),
counts AS (
    SELECT month_start, language, count(*) AS repos
    FROM month_ends
    WHERE language IS NOT NULL
    GROUP BY month_start, language
)
SELECT
    c.*,
    100 * c.repos / sum(c.repos) OVER (PARTITION BY c.month_start) AS share_pct,
    CASE WHEN c.month_start > (SELECT min(month_start) FROM month_ends)
        THEN c.repos - coalesce(p.repos, 0) END AS repos_change
FROM counts c
LEFT JOIN counts p ON p.language = c.language AND p.month_start = c.month_start - INTERVAL 1 MONTH
