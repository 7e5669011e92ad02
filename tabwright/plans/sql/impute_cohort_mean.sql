WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
), means AS (
    SELECT split, avg(fare) AS of_split,
           avg(fare) FILTER (pclass = 3 AND sex = 'male' AND sibsp = 0 AND parch = 0 AND embarked = 'S' AND age > 60)
               AS of_cohort
    FROM sheet
    GROUP BY split
)
SELECT row_id, split, coalesce(sheet.fare, of_cohort, of_split) AS fare,
       CASE WHEN sheet.fare IS NOT NULL THEN 'own' WHEN of_cohort IS NOT NULL THEN 'cohort'
            WHEN of_split IS NOT NULL THEN 'split' ELSE 'none' END AS source
FROM sheet JOIN means USING (split)
