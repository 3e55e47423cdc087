-- An expression over star_growth and prev_stars of the enclosing query. It rounds in integers,
-- because DuckDB divides decimals as doubles.
(
    sign(star_growth) * sign(prev_stars) * (
        (abs(star_growth::HUGEINT) * 20000 + abs(prev_stars))
        // (2 * abs(nullif(prev_stars, 0)::HUGEINT))
    )
)::DOUBLE / 100
