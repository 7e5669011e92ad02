SELECT run_id, split, make_timestamp(epoch_us(scored_at))::date AS day,
       count(*) FILTER (survived = 1 AND score > 0.5) AS tp, count(*) FILTER (survived = 0 AND score > 0.5) AS fp,
       count(*) FILTER (survived = 0 AND score <= 0.5) AS tn, count(*) FILTER (survived = 1 AND score <= 0.5) AS fn,
       (tp + tn) / count(*) AS accuracy
FROM model_scores
WHERE survived IN (0, 1) AND NOT isnan(score)
GROUP BY run_id, split, day
