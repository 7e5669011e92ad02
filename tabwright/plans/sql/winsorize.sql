WITH sheet AS (
    SELECT row_id, split, survived, if(isnan(fare), NULL, fare) AS fare FROM split_passengers
), bounds AS (
    SELECT quantile_cont(fare, 0.05) AS low, quantile_cont(fare, 0.95) AS high FROM sheet WHERE split = 'train'
)
SELECT row_id, split,
       CASE WHEN split = 'train' AND sheet.fare < low THEN low
            WHEN split = 'train' AND sheet.fare > high THEN high ELSE sheet.fare END AS fare,
       coalesce(split = 'train' AND sheet.fare NOT BETWEEN low AND high, false) AS capped
FROM sheet, bounds
