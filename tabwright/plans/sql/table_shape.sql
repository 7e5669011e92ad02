SELECT split, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share, 14 AS n_columns,
       'row_id bigint, split string, survived int, pclass int, name string, sex string, age double, sibsp int, '
       || 'parch int, ticket string, fare double, cabin string, embarked string, home_dest string' AS column_types
FROM split_passengers
GROUP BY split
