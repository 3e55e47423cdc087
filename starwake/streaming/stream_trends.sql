WITH snapshot AS (
    SELECT *, start_date AS dbt_valid_from, end_date AS dbt_valid_to FROM $replay_history
)
SELECT * FROM $trends_of_snapshot
