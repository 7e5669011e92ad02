SELECT row_id, split, nullif(cabin[1], '') AS deck
FROM split_passengers
