WITH sheet AS (
    SELECT row_id, split, survived, if(isnan(fare), NULL, fare) AS fare FROM split_passengers
), fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM sheet WHERE split = 'train')
)
SELECT row_id, split, survived, fare
FROM sheet, fences
WHERE split <> 'train' OR fare BETWEEN lower_fence AND upper_fence
