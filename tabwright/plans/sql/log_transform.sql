SELECT row_id, split, CASE WHEN fare > -1 AND NOT isnan(fare) THEN ln(1 + fare) END AS log_fare
FROM split_passengers
