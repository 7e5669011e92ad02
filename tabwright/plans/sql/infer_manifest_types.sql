WITH parsed AS (
    SELECT file_id, line_no,
           CASE WHEN line <> '' AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT DISTINCT * FROM manifest_lines)
), headers AS (
    SELECT file_id, fields AS names, unnest(fields) AS column_name, generate_subscripts(fields, 1)::int AS position
    FROM parsed
    WHERE line_no = 1
), cells AS (
    SELECT h.file_id, position, column_name, fields[position] AS text, text NOT IN ('', 'NaN') AS known
    FROM headers h LEFT JOIN parsed p ON p.file_id = h.file_id AND line_no > 1 AND len(fields) = len(names)
)
SELECT file_id, position, column_name,
       CASE WHEN bool_or(known AND NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
            WHEN bool_and(known AND NOT contains(text, '.')) THEN 'bigint' ELSE 'double' END AS inferred_type,
       count(*) FILTER (known) AS n_values, count(*) FILTER (NOT known) AS n_missing
FROM cells
GROUP BY file_id, position, column_name
