WITH parsed AS (
    SELECT file_id, line_no,
           CASE WHEN line <> '' AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT DISTINCT * FROM manifest_lines)
), headers AS (
    SELECT file_id, fields AS names,
           [name FOR name IN ['survived', 'pclass', 'name', 'age', 'ticket', 'fare', 'home.dest']
                 IF NOT list_contains(fields, name)] AS lacking
    FROM parsed
    WHERE line_no = 1 AND fields IS NOT NULL
), texts AS (
    SELECT file_id, line_no,
           nullif(fields[list_position(names, 'survived')], '') AS survived,
           nullif(fields[list_position(names, 'pclass')], '') AS pclass,
           nullif(fields[list_position(names, 'name')], '') AS name,
           nullif(fields[list_position(names, 'sex')], '') AS sex,
           nullif(fields[list_position(names, 'age')], '') AS age,
           nullif(fields[list_position(names, 'sibsp')], '') AS sibsp,
           nullif(fields[list_position(names, 'parch')], '') AS parch,
           nullif(fields[list_position(names, 'ticket')], '') AS ticket,
           nullif(fields[list_position(names, 'fare')], '') AS fare,
           nullif(fields[list_position(names, 'cabin')], '') AS cabin,
           nullif(fields[list_position(names, 'embarked')], '') AS embarked,
           nullif(fields[list_position(names, 'boat')], '') AS boat,
           nullif(fields[list_position(names, 'body')], '') AS body,
           nullif(fields[list_position(names, 'home.dest')], '') AS home_dest
    FROM parsed JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(lacking) = 0 AND len(fields) = len(names)
), good AS (
    SELECT *
    FROM (
        SELECT *
        FROM texts
        WHERE coalesce(regexp_full_match(COLUMNS(['survived', 'pclass', 'sibsp', 'parch']), '-?[0-9]{1,9}'), true)
    )
    WHERE coalesce(regexp_full_match(COLUMNS(['age', 'fare', 'body']), '-?[0-9]{1,9}(\.[0-9]+)?|NaN'), true)
)
SELECT * REPLACE (
    survived::int AS survived,
    pclass::int AS pclass,
    nullif(age, 'NaN')::double AS age,
    sibsp::int AS sibsp,
    parch::int AS parch,
    nullif(fare, 'NaN')::double AS fare,
    nullif(body, 'NaN')::double AS body
)
FROM good
