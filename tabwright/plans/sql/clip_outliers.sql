WITH sheet AS (
    SELECT row_id, split, survived, if(isnan(fare), NULL, fare) AS fare FROM split_passengers
), fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM sheet WHERE split = 'train')
)
SELECT row_id, split,
       CASE WHEN split = 'train' AND sheet.fare < lower_fence THEN lower_fence
            WHEN split = 'train' AND sheet.fare > upper_fence THEN upper_fence ELSE sheet.fare END AS fare,
       coalesce(split = 'train' AND sheet.fare NOT BETWEEN lower_fence AND upper_fence, false) AS capped
FROM sheet, fences
