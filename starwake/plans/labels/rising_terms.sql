WITH open_rows AS (
    SELECT concat(v.name, ' ', v.description) AS text, coalesce(t.star_growth > 0, false) AS rising
    FROM $versions v
    JOIN $repo_trends t ON t.repo_id = v.repo_id AND t.last_updated = v.dbt_valid_from
),
counts AS (
    SELECT term, count(*) FILTER (rising) AS rising_repos, count(*) AS all_repos
    FROM (SELECT rising, unnest($terms_of_text) AS term FROM open_rows)
    GROUP BY term
    HAVING rising_repos >= 3
)
SELECT
    *,
    rising_repos / all_repos / (SELECT count(*) FILTER (rising) / count(*) FROM open_rows) AS lift,
    row_number() OVER (ORDER BY rising_repos DESC, term) AS place
FROM counts
