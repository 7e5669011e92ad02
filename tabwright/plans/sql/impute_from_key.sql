WITH tickets AS (
    SELECT ticket, count(*) AS n, arg_min(home_dest, row_id) FILTER (home_dest IS NOT NULL) AS first_dest
    FROM passengers
    GROUP BY ticket
)
SELECT row_id, coalesce(p.home_dest, first_dest, 'Unknown') AS home_dest,
       CASE WHEN p.home_dest IS NOT NULL THEN 'own' WHEN first_dest IS NOT NULL THEN 'ticket' ELSE 'default' END AS source
FROM passengers p LEFT JOIN tickets USING (ticket)
