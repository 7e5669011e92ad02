WITH feed AS (
    SELECT DISTINCT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
           make_timestamp(epoch_us(coalesce(boarded_at, sent_at)))::date AS day
    FROM boardings
), gaps AS (
    UNPIVOT (SELECT day, COLUMNS(* EXCLUDE (day, boarding_id, boarded_at, sent_at)) IS NULL FROM feed)
    ON COLUMNS(* EXCLUDE day) INTO NAME column_name VALUE missing
)
SELECT day, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS null_count, null_count / n_rows * 100 AS null_pct
FROM gaps
GROUP BY day, column_name
