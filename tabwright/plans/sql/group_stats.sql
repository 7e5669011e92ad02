WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
), groupings AS (
    SELECT split, 'pclass' AS grouped_by, pclass::varchar AS group_value, 'age' AS measure, age AS value FROM sheet
    UNION ALL SELECT split, 'sex', sex, 'age', age FROM sheet
    UNION ALL SELECT split, 'embarked', embarked, 'age', age FROM sheet
    UNION ALL SELECT split, 'embarked|pclass', embarked || '|' || pclass, 'fare', fare FROM sheet
)
SELECT split, grouped_by, group_value, measure, count(value) AS n, avg(value) AS mean, median(value) AS median
FROM groupings
WHERE group_value IS NOT NULL
GROUP BY ALL
