WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
), aged AS (
    SELECT * REPLACE (coalesce(
        age, CASE WHEN pclass IS NOT NULL AND sex IS NOT NULL THEN median(age) OVER (PARTITION BY split, pclass, sex) END
    ) AS age)
    FROM sheet
), filled AS (
    SELECT * REPLACE (
        coalesce(pclass, median(pclass) OVER (PARTITION BY split), 0) AS pclass,
        coalesce(fare, median(fare) OVER (PARTITION BY split), 0) AS fare,
        coalesce(age, median(age) OVER (PARTITION BY split), 0) AS age,
        coalesce(embarked, 'S') AS embarked
    ), nullif(cabin[1], '') AS deck
    FROM aged
), train AS (
    SELECT * FROM filled WHERE split = 'train'
), placed AS (
    SELECT *,
           (pclass - (SELECT avg(pclass) FROM train)) / (SELECT coalesce(nullif(stddev_pop(pclass), 0), 1) FROM train) AS x,
           (fare - (SELECT avg(fare) FROM train)) / (SELECT coalesce(nullif(stddev_pop(fare), 0), 1) FROM train) AS y,
           (age - (SELECT avg(age) FROM train)) / (SELECT coalesce(nullif(stddev_pop(age), 0), 1) FROM train) AS z
    FROM filled
), donors AS (
    SELECT * FROM placed WHERE split = 'train' AND deck IS NOT NULL
), nearest AS (
    -- By brute force: every unknown deck against every donor.
    SELECT q.split, q.row_id, d.deck
    FROM placed q, donors d
    WHERE q.deck IS NULL AND (SELECT count(*) FROM donors) >= 2
    QUALIFY row_number() OVER (
        PARTITION BY q.split, q.row_id
        ORDER BY round(pow(q.x - d.x, 2) + pow(q.y - d.y, 2) + pow(q.z - d.z, 2), 9), d.row_id
    ) <= 5
), votes AS (
    SELECT split, row_id, deck AS vote
    FROM nearest
    GROUP BY split, row_id, deck
    QUALIFY row_number() OVER (PARTITION BY split, row_id ORDER BY count(*) DESC, deck) = 1
)
SELECT row_id, split, survived, pclass, age, fare, embarked, coalesce(filled.deck, vote, 'Unknown') AS deck
FROM filled LEFT JOIN votes USING (split, row_id)
