SELECT row_id, nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS raw_title,
       CASE WHEN raw_title IN ('Mr', 'Miss', 'Mrs', 'Master') THEN raw_title ELSE 'Rare' END AS title
FROM passengers
