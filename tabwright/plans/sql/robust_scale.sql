WITH sheet AS (
    SELECT row_id, split, survived, if(isnan(fare), NULL, fare) AS fare FROM split_passengers
), fitted AS (
    SELECT median(fare) AS centre, quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25) AS spread
    FROM sheet
    WHERE split = 'train'
)
SELECT row_id, split, (fare - centre) / coalesce(nullif(spread, 0), 1) AS fare
FROM sheet, fitted
