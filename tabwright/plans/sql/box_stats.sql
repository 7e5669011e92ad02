-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM passengers
), numbers AS (
    SELECT column_name, value
    FROM (SELECT COLUMNS(['age', 'fare', 'sibsp', 'parch'])::double FROM sheet RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, fare, sibsp, parch))
), boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, count(value) AS n, q1, median, q3,
       least(min(value) FILTER (value >= lower_fence), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (value < lower_fence) AS n_below,
       count(*) FILTER (value > upper_fence) AS n_above
FROM numbers JOIN boxes USING (column_name)
GROUP BY column_name, q1, median, q3
