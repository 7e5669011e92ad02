-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM passengers
), numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])::double
        FROM sheet RIGHT JOIN (SELECT 1) ON true
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (survived, pclass, age, sibsp, parch, fare))
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM numbers
GROUP BY column_name
