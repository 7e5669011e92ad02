SELECT ticket, count(DISTINCT boarding_id) AS ticket_count,
       coalesce(arg_min(home_dest, boarding_id) FILTER (home_dest IS NOT NULL), 'Unknown') AS home_dest
FROM boardings
WHERE ticket IS NOT NULL
GROUP BY ticket
