WITH sheet AS (
    SELECT row_id, split, pclass, sex, if(isnan(age), NULL, age) AS age FROM split_passengers
), by_group AS (
    SELECT row_id, split, age AS own,
           CASE WHEN pclass IS NOT NULL AND sex IS NOT NULL THEN median(age) OVER (PARTITION BY split, pclass, sex) END
               AS of_group
    FROM sheet
), by_split AS (
    SELECT *, median(coalesce(own, of_group)) OVER (PARTITION BY split) AS of_split FROM by_group
)
SELECT row_id, split, coalesce(own, of_group, of_split) AS age,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN of_group IS NOT NULL THEN 'group'
            WHEN of_split IS NOT NULL THEN 'split' ELSE 'none' END AS source
FROM by_split
