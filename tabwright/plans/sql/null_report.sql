WITH sheet AS (
    SELECT * REPLACE (
        if(isnan(age), NULL, age) AS age,
        if(isnan(fare), NULL, fare) AS fare,
        if(isnan(body), NULL, body) AS body
    ) FROM passengers
), known AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_id)) FROM sheet) ON COLUMNS(*) INTO NAME column_name VALUE n_known
), missing AS (
    SELECT column_name, n_rows, n_rows - n_known AS null_count FROM known, (SELECT count(*) AS n_rows FROM sheet)
)
SELECT column_name, null_count,
       round_even(null_count * 10000 / nullif(n_rows, 0), 0) / 100 AS null_pct,
       row_number() OVER (ORDER BY null_count DESC, column_name)::int AS rank
FROM missing
