WITH train AS (
    SELECT fare FROM split_passengers WHERE split = 'train' AND NOT isnan(fare)
), fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM train)
)
SELECT DISTINCT boarding_id, boarded_at, fare, CASE WHEN fare < lower_fence THEN 'low' ELSE 'high' END AS side
FROM boardings, fences
WHERE NOT isnan(fare) AND (fare < lower_fence OR fare > upper_fence)
