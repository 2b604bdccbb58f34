SELECT
    c.id AS card_id,
    c.creation_date AS ordered_date,
    (
        SELECT min(s.creation_date)
        FROM {{first_instances}} f JOIN card_instance_shipping s ON s.card_instance_id = f.id
        WHERE f.card_id = c.id AND s.status = 'shipped'
    ) AS issued_date,
    (SELECT min(i.activation_date) FROM card_instance i WHERE i.card_id = c.id) AS activation_date,
    (SELECT min(t.tx_date) FROM card_transactions t WHERE t.card_id = c.id) AS first_used_date
FROM card c
