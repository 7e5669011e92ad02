SELECT row_id, ticket, CASE WHEN ticket IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY ticket) END AS ticket_count
FROM passengers
