SELECT row_id, split,
       coalesce(pclass, median(pclass) OVER own_split) AS pclass,
       coalesce(age, median(age) OVER own_split) AS age,
       coalesce(sibsp, median(sibsp) OVER own_split) AS sibsp,
       coalesce(parch, median(parch) OVER own_split) AS parch,
       coalesce(fare, median(fare) OVER own_split) AS fare
FROM (SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers)
WINDOW own_split AS (PARTITION BY split)
