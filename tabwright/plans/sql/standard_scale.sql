WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
), train AS (
    SELECT * FROM sheet WHERE split = 'train'
)
SELECT row_id, split,
       (age - (SELECT avg(age) FROM train)) / (SELECT coalesce(nullif(stddev_pop(age), 0), 1) FROM train) AS age,
       (fare - (SELECT avg(fare) FROM train)) / (SELECT coalesce(nullif(stddev_pop(fare), 0), 1) FROM train) AS fare
FROM sheet
