WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM passengers
), numbers AS (
    SELECT row_id, column_name, value
    FROM (SELECT row_id, COLUMNS(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])::double FROM sheet)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (survived, pclass, age, sibsp, parch, fare))
), binned AS (
    SELECT row_id, column_name,
           list_position(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'], column_name) AS place,
           min(value) OVER (PARTITION BY column_name) AS low, max(value) OVER (PARTITION BY column_name) AS high,
           CASE WHEN low = high THEN 0 ELSE least(floor((value - low) * 20 / (high - low)), 19) END::int AS bin
    FROM numbers
    WHERE value IS NOT NULL
)
SELECT x.column_name AS column_x, y.column_name AS column_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM binned x JOIN binned y ON x.row_id = y.row_id AND x.place < y.place
GROUP BY ALL
