WITH texts AS (
    UNPIVOT (SELECT split, sex, embarked, nullif(cabin[1], '') AS deck, home_dest FROM split_passengers)
    ON sex, embarked, deck, home_dest INTO NAME column_name VALUE value
)
SELECT column_name, value, bool_or(split = 'train') AS in_train, bool_or(split <> 'train') AS in_holdout
FROM texts
GROUP BY column_name, value
