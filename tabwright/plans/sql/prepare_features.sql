WITH sheet AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM split_passengers
), tickets AS (
    SELECT ticket, count(*) AS n, arg_min(home_dest, row_id) FILTER (home_dest IS NOT NULL) AS first_dest
    FROM sheet
    GROUP BY ticket
), derived AS (
    SELECT row_id, split, survived, pclass, sex, age, fare, cabin, embarked,
           coalesce(sibsp, (SELECT median(sibsp) FROM sheet WHERE split = 'train'), 0) AS sibsp,
           coalesce(parch, (SELECT median(parch) FROM sheet WHERE split = 'train'), 0) AS parch,
           coalesce(home_dest, first_dest, 'Unknown') AS destination, coalesce(n, 1) AS ticket_count, name
    FROM sheet LEFT JOIN tickets USING (ticket)
), aged AS (
    SELECT * REPLACE (coalesce(
        age, CASE WHEN pclass IS NOT NULL AND sex IS NOT NULL THEN median(age) OVER (PARTITION BY split, pclass, sex) END
    ) AS age)
    FROM derived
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
), complete AS (
    SELECT split, row_id, embarked, coalesce(deck, vote, 'Unknown') AS deck, sex,
           CASE WHEN destination IN ('New York, NY', 'London', 'Paris, France', 'Montreal, PQ', 'Unknown')
                THEN destination ELSE 'Other' END AS home_dest,
           CASE WHEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) IN ('Mr', 'Miss', 'Mrs', 'Master')
                THEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) ELSE 'Rare' END AS title
    FROM filled LEFT JOIN votes USING (split, row_id)
), categories AS (
    SELECT split, row_id, source, value
    FROM complete
    UNPIVOT INCLUDE NULLS (value FOR source IN (embarked, deck, home_dest, title, sex))
), vocabulary AS (
    SELECT source, value, source || '_' || coalesce(value, 'null') AS indicator,
           list_position(['embarked', 'deck', 'home_dest', 'title', 'sex'], source) AS place
    FROM (SELECT DISTINCT source, value FROM categories WHERE split = 'train')
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY value NULLS LAST) > 1
), encoded AS (
    SELECT split, row_id, coalesce(string_agg(indicator, '|' ORDER BY place), '') AS indicators,
           (SELECT count(*) FROM vocabulary)::int AS n_indicators
    FROM categories c LEFT JOIN vocabulary v ON c.source = v.source AND c.value IS NOT DISTINCT FROM v.value
    GROUP BY split, row_id
)
SELECT row_id, split, survived,
       (pclass - (SELECT min(pclass) FROM train))
           / (SELECT coalesce(nullif(max(pclass) - min(pclass), 0), 1) FROM train) AS pclass,
       (age - (SELECT avg(age) FROM train)) / (SELECT coalesce(nullif(stddev_pop(age), 0), 1) FROM train) AS age,
       (sibsp - (SELECT min(sibsp) FROM train))
           / (SELECT coalesce(nullif(max(sibsp) - min(sibsp), 0), 1) FROM train) AS sibsp,
       (parch - (SELECT min(parch) FROM train))
           / (SELECT coalesce(nullif(max(parch) - min(parch), 0), 1) FROM train) AS parch,
       (fare - (SELECT avg(fare) FROM train)) / (SELECT coalesce(nullif(stddev_pop(fare), 0), 1) FROM train) AS fare,
       (ticket_count - (SELECT min(ticket_count) FROM train))
           / (SELECT coalesce(nullif(max(ticket_count) - min(ticket_count), 0), 1) FROM train) AS ticket_count,
       indicators, n_indicators
FROM filled JOIN encoded USING (split, row_id)
