-- The data lines of the known exports. A layout has a letter per column:
-- i for integer, d for decimal, t for time and s for text.
WITH layouts(file_name, layout) AS (
    VALUES ('card.csv', 'its'), ('card_instance.csv', 'iitttss'),
        ('card_instance_shipping.csv', 'ist'), ('transactions.csv', 'iissdst')
)
SELECT drop_id, file_name, line_no,
    CASE
        WHEN count(field) <> length(layout) THEN 'layout'
        WHEN bool_or(field <> '' AND layout[column_no] = 'i' AND NOT is_bigint) THEN 'number'
        WHEN bool_or(field <> '' AND layout[column_no] = 'd' AND NOT is_double) THEN 'number'
        WHEN bool_or(field <> '' AND layout[column_no] = 't' AND NOT is_time) THEN 'date'
    END AS problem,
    list(nullif(field, '') ORDER BY column_no) AS fields
FROM csv_lines
JOIN layouts USING (file_name)
LEFT JOIN {{csv_fields}} USING (drop_id, file_name, line_no)
WHERE line_no <> 1 AND line_text <> ''
GROUP BY drop_id, file_name, line_no, layout
