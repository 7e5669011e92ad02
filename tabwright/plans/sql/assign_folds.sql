WITH train AS (
    SELECT row_id, survived, survived <> first_value(survived) OVER (ORDER BY row_id) AS second_class
    FROM feature_rows
    WHERE split = 'train'
), dealt AS (
    SELECT survived, (row_number() OVER (ORDER BY second_class) - 1) % 5 AS fold FROM train
), places AS (
    SELECT survived, fold, row_number() OVER (PARTITION BY survived ORDER BY fold) AS place FROM dealt
), ranked AS (
    SELECT row_id, survived, ntile(5) OVER (ORDER BY row_id) - 1 AS plain_fold,
           row_number() OVER (PARTITION BY survived ORDER BY row_id) AS place
    FROM train
)
SELECT row_id, survived, plain_fold::int AS plain_fold, fold::int AS stratified_fold
FROM ranked JOIN places USING (survived, place)
