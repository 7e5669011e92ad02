SELECT split, cabin[1] AS deck, count(*) AS n, round_even(sum(survived) * 1000 / count(*), 0) / 1000 AS survival_rate
FROM split_passengers
WHERE cabin <> ''
GROUP BY ALL
