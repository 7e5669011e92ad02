WITH sheet AS (
    SELECT row_id, split, pclass, sex, if(isnan(age), NULL, age) AS age, sibsp, parch,
           if(isnan(fare), NULL, fare) AS fare, cabin, embarked
    FROM split_passengers
)
SELECT row_id, 'fare' AS missing_column, * EXCLUDE row_id FROM sheet WHERE fare IS NULL
UNION ALL
SELECT row_id, 'embarked', * EXCLUDE row_id FROM sheet WHERE embarked IS NULL
