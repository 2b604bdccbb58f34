WITH versions AS (
    SELECT DISTINCT * FROM card_instance_updates
    UNION ALL BY NAME
    SELECT * FROM card_instance
),
fields AS (
    SELECT update_id, exported_at, id, column_name, new_value
    FROM (SELECT update_id, exported_at, id,
        COLUMNS(* EXCLUDE (update_id, exported_at, id))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        card_id, creation_date, activation_date, deactivation_date, status, deactivation_reason
    ))
)
SELECT update_id, exported_at, id, column_name,
    lag(new_value) OVER (PARTITION BY id, column_name ORDER BY update_id NULLS FIRST) AS old_value,
    new_value
FROM fields
QUALIFY update_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
