WITH derived AS (
    SELECT row_id, split, embarked, sex, nullif(cabin[1], '') AS deck,
           CASE WHEN home_dest IN ('New York, NY', 'London', 'Paris, France', 'Montreal, PQ', 'Unknown')
                THEN home_dest ELSE 'Other' END AS home_dest,
           CASE WHEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) IN ('Mr', 'Miss', 'Mrs', 'Master')
                THEN regexp_extract(name, ' ([A-Za-z]+)\.', 1) ELSE 'Rare' END AS title
    FROM split_passengers
), categories AS (
    SELECT split, row_id, source, value
    FROM derived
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
SELECT row_id, split, indicators, n_indicators
FROM encoded
