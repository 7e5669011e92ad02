WITH sheet AS (
    SELECT * REPLACE (
        if(isnan(age), NULL, age) AS age,
        if(isnan(fare), NULL, fare) AS fare,
        if(isnan(body), NULL, body) AS body
    ) FROM passengers
), known AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE row_id)) FROM sheet) ON COLUMNS(*) INTO NAME column_name VALUE n_known
), fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM sheet)
)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS value FROM sheet
UNION ALL SELECT 'shape', 'columns', count(*) FROM known
UNION ALL SELECT 'missing', column_name, (SELECT count(*) FROM sheet) - n_known AS gaps FROM known WHERE gaps > 0
UNION ALL SELECT 'numeric', unnest(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare', 'body']), 1
UNION ALL SELECT 'outliers', 'fare', count(*) FROM sheet, fences WHERE fare < lower_fence OR fare > upper_fence
UNION ALL SELECT 'target', 'died', count(*) FROM sheet WHERE survived = 0
UNION ALL SELECT 'target', 'survived', count(*) FROM sheet WHERE survived = 1
