SELECT row_id, survived,
       count(*) OVER () / (count(DISTINCT survived) OVER () * count(*) OVER (PARTITION BY survived)) AS weight
FROM feature_rows
WHERE split = 'train'
