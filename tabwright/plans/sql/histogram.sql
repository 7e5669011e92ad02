WITH ages AS (
    SELECT split, age FROM split_passengers WHERE NOT isnan(age)
), ranges AS (
    SELECT split, CASE WHEN min(age) = max(age) THEN 0.5 ELSE 0 END AS widening,
           min(age) - widening AS low, max(age) + widening AS high
    FROM ages
    GROUP BY split
), counts AS (
    SELECT split, least(floor((age - low) * 30 / (high - low)), 29)::int AS bin, count(*) AS n
    FROM ages JOIN ranges USING (split)
    GROUP BY ALL
)
SELECT split, bin, low + bin * (high - low) / 30 AS bin_low, low + (bin + 1) * (high - low) / 30 AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30))::int AS bin FROM ranges) LEFT JOIN counts USING (split, bin)
