SELECT
    c.id AS card_id,
    (SELECT count(*) FROM card_instance i WHERE i.card_id = c.id) AS n_instances,
    f.id AS first_instance_id,
    l.id AS latest_instance_id,
    l.status AS latest_status,
    l.activation_date AS latest_activation_date,
    l.deactivation_date AS latest_deactivation_date
FROM card c
LEFT JOIN {{first_instances}} f ON f.card_id = c.id
LEFT JOIN {{latest_instances}} l ON l.card_id = c.id
