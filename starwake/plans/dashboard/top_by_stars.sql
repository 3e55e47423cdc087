SELECT
    row_number() OVER (ORDER BY stars DESC NULLS FIRST, repo_id, dbt_valid_from)::INT AS place,
    repo_id, name, stars
FROM $versions
QUALIFY place <= 5
