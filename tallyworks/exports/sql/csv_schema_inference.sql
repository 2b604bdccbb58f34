WITH fields AS {{csv_fields}}
SELECT h.drop_id, h.file_name, h.column_no::INT AS column_no, h.field AS column_name,
    CASE
        WHEN bool_and(d.is_int) FILTER (d.field <> '') THEN 'int'
        WHEN bool_and(d.is_bigint) FILTER (d.field <> '') THEN 'bigint'
        WHEN bool_and(d.is_double) FILTER (d.field <> '') THEN 'double'
        WHEN bool_and(d.is_time) FILTER (d.field <> '') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (d.field <> '') AS n_filled,
    count(*) FILTER (d.field = '') AS n_empty
FROM fields h
LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1) d USING (drop_id, file_name, width, column_no)
WHERE h.line_no = 1 AND h.file_name LIKE '%.csv'
GROUP BY 1, 2, 3, 4
