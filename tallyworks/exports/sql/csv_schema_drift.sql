WITH layouts (file_name, names, types) AS (
    VALUES
        ('card.csv', ['id', 'creation_date', 'status'], ['bigint', 'timestamp', 'string']),
        ('card_instance.csv',
            ['id', 'card_id', 'creation_date', 'activation_date', 'deactivation_date', 'status',
                'deactivation_reason'],
            ['bigint', 'bigint', 'timestamp', 'timestamp', 'timestamp', 'string', 'string']),
        ('card_instance_shipping.csv',
            ['card_instance_id', 'status', 'creation_date'], ['bigint', 'string', 'timestamp']),
        ('transactions.csv',
            ['id', 'card_id', 'merchant_name', 'status', 'transaction_amount',
                'transaction_currency', 'tx_date'],
            ['bigint', 'bigint', 'string', 'string', 'double', 'string', 'timestamp'])
),
found AS (FROM {{csv_schema_inference}} SEMI JOIN layouts USING (file_name)),
expected AS (
    SELECT drop_id, file_name, generate_subscripts(names, 1)::INT AS column_no,
        unnest(names) AS expected_name, unnest(types) AS expected_type
    FROM (SELECT DISTINCT drop_id, file_name FROM csv_lines) JOIN layouts USING (file_name)
)
SELECT drop_id, file_name, column_no,
    CASE
        WHEN column_name IS NULL THEN 'missing'
        WHEN expected_name IS NULL THEN 'extra'
        WHEN column_name <> expected_name THEN 'renamed'
        WHEN n_filled > 0 AND expected_type NOT IN ('string', inferred_type)
            AND NOT (expected_type = 'bigint' AND inferred_type = 'int')
            AND NOT (expected_type = 'double' AND inferred_type IN ('int', 'bigint'))
            THEN 'retyped'
    END AS drift,
    expected_name, column_name, expected_type, inferred_type
FROM expected FULL JOIN found USING (drop_id, file_name, column_no)
WHERE drift IS NOT NULL
