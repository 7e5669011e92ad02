-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH train AS (
    SELECT * EXCLUDE split FROM feature_rows WHERE split = 'train'
), stored AS (
    SELECT row_id, survived, feature, if(isnan(value), NULL, value) AS value
    FROM (SELECT train.* FROM train RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, survived))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN'::double) AS r
FROM stored a JOIN stored b ON a.row_id IS NOT DISTINCT FROM b.row_id
GROUP BY ALL
