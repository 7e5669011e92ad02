WITH tickets AS (
    SELECT ticket, count(*) AS n, arg_min(home_dest, row_id) FILTER (home_dest IS NOT NULL) AS first_dest
    FROM passengers
    GROUP BY ticket
), counted AS (
    SELECT row_id, coalesce(home_dest, first_dest, 'Unknown') AS filled, count(*) OVER (PARTITION BY filled) AS frequency
    FROM passengers LEFT JOIN tickets USING (ticket)
)
SELECT row_id, CASE WHEN frequency > 10 THEN filled ELSE 'Other' END AS home_dest, frequency
FROM counted
