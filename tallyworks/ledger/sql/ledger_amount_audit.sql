SELECT block_height, page, pos,
    list_sum(input_amounts)::BIGINT AS input_total,
    list_sum(output_amounts)::BIGINT AS output_total,
    CASE
        WHEN len(input_amounts) + len(output_amounts) = 0 THEN 'no_amounts'
        WHEN len(input_amounts) <> len(inputs) OR len(output_amounts) <> len(outputs)
            THEN 'misaligned'
        WHEN len(list_filter(
            input_amounts || output_amounts || [fee, outputs_value], lambda x: x IS NULL OR x < 0
        )) > 0 THEN 'bad_value'
        WHEN output_total IS DISTINCT FROM outputs_value THEN 'outputs_differ'
        WHEN len(inputs) = 0 THEN 'no_inputs'
        WHEN input_total <> outputs_value + fee THEN 'inputs_differ'
        ELSE 'balanced'
    END AS verdict
FROM {{valued_records}}
