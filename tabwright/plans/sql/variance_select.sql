-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH train AS (
    SELECT * EXCLUDE split FROM feature_rows WHERE split = 'train'
), stored AS (
    SELECT row_id, survived, feature, if(isnan(value), NULL, value) AS value
    FROM (SELECT train.* FROM train RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, survived))))
), filled AS (
    SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS value) FROM stored
)
SELECT feature, var_pop(value) FILTER (row_id IS NOT NULL) AS variance, coalesce(variance > 0.01, false) AS kept,
       kept OR feature NOT IN ('pclass', 'age', 'sibsp', 'parch', 'fare', 'ticket_count') AS kept_sparing_indicators
FROM filled
GROUP BY feature
