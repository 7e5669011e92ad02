WITH texts AS (
    UNPIVOT (SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title, home_dest, ticket FROM passengers)
    ON title, home_dest, ticket INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS n, rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS rank
FROM texts
GROUP BY column_name, value
