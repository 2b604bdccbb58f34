SELECT
    c.status IS NOT DISTINCT FROM 'REQUEST_CANCELED' AS by_status,
    EXISTS (
        SELECT 1 FROM card_instance i WHERE i.card_id = c.id AND i.deactivation_reason IS NOT NULL
    ) AS by_reason,
    l.deactivation_date IS NOT NULL AS by_date,
    l.deactivation_reason AS latest_reason,
    count(*) AS n_cards
FROM card c LEFT JOIN {{latest_instances}} l ON l.card_id = c.id
GROUP BY 1, 2, 3, 4
