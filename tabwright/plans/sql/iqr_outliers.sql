WITH sheet AS (
    SELECT row_id, if(isnan(fare), NULL, fare) AS fare FROM passengers
), fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM sheet)
)
SELECT row_id, fare, CASE WHEN fare < lower_fence THEN 'low' ELSE 'high' END AS side, lower_fence, upper_fence
FROM sheet, fences
WHERE fare < lower_fence OR fare > upper_fence
