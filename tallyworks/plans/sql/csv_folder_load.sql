SELECT drop_id, file_name, replace(file_name, '.csv', '') AS table_name,
    count(line_no) AS n_lines,
    min(line_no) FILTER (problem IS NOT NULL) AS first_bad_line,
    CASE WHEN count(problem) = 0 THEN count(line_no) ELSE 0 END AS n_loaded
FROM (SELECT DISTINCT drop_id, file_name FROM csv_lines)
LEFT JOIN {{csv_line_problems}} USING (drop_id, file_name)
WHERE file_name IN ('card.csv', 'card_instance.csv', 'card_instance_shipping.csv', 'transactions.csv')
GROUP BY 1, 2
