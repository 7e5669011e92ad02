SELECT row_id, split, coalesce(embarked, 'S') AS embarked, coalesce(home_dest, 'Unknown') AS home_dest
FROM split_passengers
