WITH tickets AS (
    SELECT ticket, count(*) AS n, arg_min(home_dest, row_id) FILTER (home_dest IS NOT NULL) AS first_dest
    FROM passengers
    GROUP BY ticket
)
SELECT row_id, survived, pclass, sex, if(isnan(age), NULL, age) AS age, sibsp, parch,
       if(isnan(fare), NULL, fare) AS fare, cabin, embarked, coalesce(home_dest, first_dest, 'Unknown') AS home_dest,
       CASE WHEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) IN ('Mr', 'Miss', 'Mrs', 'Master')
            THEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) ELSE 'Rare' END AS title,
       coalesce(n, 1) AS ticket_count
FROM passengers LEFT JOIN tickets USING (ticket)
