WITH usable AS (
    SELECT run_id, split, survived AS actual, score, (score > 0.5)::int AS predicted
    FROM model_scores
    WHERE survived IN (0, 1) AND NOT isnan(score)
), per_class AS (
    SELECT run_id, split, class::varchar AS label, count(*) FILTER (actual = class AND predicted = class) AS hits,
           count(*) FILTER (actual = class) AS support,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM usable, (VALUES (0), (1)) classes(class)
    GROUP BY run_id, split, class
), report AS (
    SELECT run_id, split, label, precision, recall, f1, support FROM per_class
    UNION ALL
    SELECT run_id, split, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::bigint FROM per_class GROUP BY ALL
    UNION ALL
    SELECT run_id, split, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::bigint
    FROM per_class
    GROUP BY ALL
)
SELECT * FROM report
