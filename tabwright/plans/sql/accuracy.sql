WITH usable AS (
    SELECT run_id, split, survived AS actual, score, (score > 0.5)::int AS predicted
    FROM model_scores
    WHERE survived IN (0, 1) AND NOT isnan(score)
)
SELECT run_id, split, count(*) AS n_rows, avg((actual = predicted)::int) AS accuracy
FROM usable
GROUP BY run_id, split
