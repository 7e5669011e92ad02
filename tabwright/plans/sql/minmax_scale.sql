WITH sheet AS (
    SELECT *, CASE WHEN ticket IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY ticket) END AS ticket_count
    FROM split_passengers
), train AS (
    SELECT * FROM sheet WHERE split = 'train'
)
SELECT row_id, split,
       (pclass - (SELECT min(pclass) FROM train))
           / (SELECT coalesce(nullif(max(pclass) - min(pclass), 0), 1) FROM train) AS pclass,
       (sibsp - (SELECT min(sibsp) FROM train))
           / (SELECT coalesce(nullif(max(sibsp) - min(sibsp), 0), 1) FROM train) AS sibsp,
       (parch - (SELECT min(parch) FROM train))
           / (SELECT coalesce(nullif(max(parch) - min(parch), 0), 1) FROM train) AS parch,
       (ticket_count - (SELECT min(ticket_count) FROM train))
           / (SELECT coalesce(nullif(max(ticket_count) - min(ticket_count), 0), 1) FROM train) AS ticket_count
FROM sheet
