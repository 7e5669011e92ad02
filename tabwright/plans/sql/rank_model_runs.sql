WITH usable AS (
    SELECT run_id, split, survived AS actual, score, (score > 0.5)::int AS predicted
    FROM model_scores
    WHERE survived IN (0, 1) AND NOT isnan(score)
), mid_ranks AS (
    SELECT *, rank() OVER (PARTITION BY run_id, split ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, split, score) - 1) / 2 AS mid_rank
    FROM usable
), overall AS (
    -- The area by the rank-sum formula of Mann and Whitney.
    SELECT run_id, split, count(*) FILTER (actual = 1) AS n_pos, count(*) FILTER (actual = 0) AS n_neg,
           (sum(mid_rank * actual) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc,
           avg((actual = predicted)::int) AS accuracy
    FROM mid_ranks
    GROUP BY run_id, split
)
SELECT runs.run_id, model_type, val.accuracy AS val_accuracy, val.auc AS val_auc,
       test.accuracy AS test_accuracy, test.auc AS test_auc, coalesce(val.auc >= 0.8, false) AS meets_target,
       row_number() OVER (ORDER BY val.accuracy DESC NULLS LAST, runs.run_id)::int AS rank
FROM model_runs runs
LEFT JOIN overall val ON val.run_id = runs.run_id AND val.split = 'val'
LEFT JOIN overall test ON test.run_id = runs.run_id AND test.split = 'test'
