SELECT 'card_without_instance' AS check_name, count(*) AS n_rows,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM card_instance i WHERE i.card_id = c.id)) AS n_failed
FROM card c
UNION ALL
SELECT 'instance_without_card', count(*), count(*) - count(c.id)
FROM card_instance i LEFT JOIN card c ON c.id = i.card_id
UNION ALL
SELECT 'activated_before_creation', count(*), count(*) FILTER (activation_date < creation_date)
FROM card_instance
UNION ALL
SELECT 'deactivated_before_creation', count(*), count(*) FILTER (deactivation_date < creation_date)
FROM card_instance
UNION ALL
SELECT 'reason_date_mismatch', count(*),
    count(*) FILTER ((deactivation_date IS NULL) <> (deactivation_reason IS NULL))
FROM card_instance
UNION ALL
SELECT 'shipping_without_instance', count(*), count(*) - count(i.id)
FROM card_instance_shipping s LEFT JOIN card_instance i ON i.id = s.card_instance_id
UNION ALL
SELECT 'tx_without_card', count(*), count(*) - count(c.id)
FROM card_transactions t LEFT JOIN card c ON c.id = t.card_id
UNION ALL
SELECT 'tx_before_card', count(*), count(*) FILTER (t.tx_date < c.creation_date)
FROM card_transactions t LEFT JOIN card c ON c.id = t.card_id
UNION ALL
SELECT 'tx_copy', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions))
FROM card_transactions
