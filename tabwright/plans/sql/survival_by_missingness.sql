-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH sheet AS (
    SELECT * REPLACE (
        if(isnan(age), NULL, age) AS age,
        if(isnan(fare), NULL, fare) AS fare,
        if(isnan(body), NULL, body) AS body
    ) FROM passengers
), labelled AS (
    SELECT sheet.* FROM (FROM sheet WHERE survived IN (0, 1)) sheet RIGHT JOIN (SELECT 1) ON true
), gaps AS (
    UNPIVOT (SELECT survived, COLUMNS(* EXCLUDE (row_id, survived)) IS NULL FROM labelled)
    ON COLUMNS(* EXCLUDE survived) INTO NAME column_name VALUE missing
)
SELECT column_name, count(survived) FILTER (NOT missing) AS n_present, count(survived) FILTER (missing) AS n_missing,
       avg(survived) FILTER (NOT missing) AS rate_present, avg(survived) FILTER (missing) AS rate_missing
FROM gaps
GROUP BY column_name
