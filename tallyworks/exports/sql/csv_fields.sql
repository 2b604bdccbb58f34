-- Every field of every well-quoted line, with the types that it fits.
WITH split AS (
    SELECT drop_id, file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM csv_lines
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
),
listed AS (
    SELECT drop_id, file_name, line_no, len(fields) AS width,
        generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM split
)
SELECT *,
    regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL AS is_int,
    regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AS is_double,
    length(field) = 19 AND field >= '0001'
        AND strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM field
        AS is_time
FROM listed
