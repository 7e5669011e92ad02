SELECT row_id, split, age, fare
FROM (SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers)
WHERE pclass = 3 AND sex = 'male' AND sibsp = 0 AND parch = 0 AND embarked = 'S' AND age > 60
