-- The outer join gives an empty table one blank row, so that every column is still reported.
WITH train AS (
    SELECT * EXCLUDE split FROM feature_rows WHERE split = 'train'
), stored AS (
    SELECT row_id, survived, feature, if(isnan(value), NULL, value) AS value
    FROM (SELECT train.* FROM train RIGHT JOIN (SELECT 1) ON true)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, survived))))
), filled AS (
    SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS value) FROM stored
), with_label AS (
    SELECT feature, nullif(corr(value, survived), 'NaN'::double) AS label_r FROM filled GROUP BY feature
), candidates AS (
    SELECT *, list_position(['pclass', 'age', 'sibsp', 'parch', 'fare', 'ticket_count'], feature) AS place
    FROM filled JOIN with_label USING (feature)
), dropped AS (
    SELECT CASE WHEN abs(a.label_r) < abs(b.label_r) THEN a.feature ELSE b.feature END AS feature
    FROM candidates a JOIN candidates b ON a.row_id = b.row_id AND a.place < b.place
    GROUP BY a.feature, b.feature, a.label_r, b.label_r
    HAVING abs(nullif(corr(a.value, b.value), 'NaN'::double)) >= 0.8
)
SELECT feature, label_r, feature NOT IN (SELECT feature FROM dropped) AS kept
FROM with_label
