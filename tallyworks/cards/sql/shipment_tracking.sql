WITH steps AS (
    SELECT DISTINCT * FROM card_instance_shipping
    WHERE status IS NOT NULL AND creation_date IS NOT NULL
),
states AS (
    SELECT i.id AS card_instance_id, i.card_id,
        first(s.status ORDER BY s.creation_date DESC, s.status DESC) AS last_status,
        count(*) FILTER (s.status = 'shipped') AS n_shipments,
        min(s.creation_date) FILTER (s.status = 'shipped') AS shipped_at
    FROM card_instance i LEFT JOIN steps s ON s.card_instance_id = i.id
    GROUP BY 1, 2
),
arrivals AS (
    SELECT *, (
        SELECT min(s.creation_date) FROM steps s
        WHERE s.card_instance_id = states.card_instance_id
            AND s.status = 'delivered' AND s.creation_date >= states.shipped_at
    ) AS delivered_at
    FROM states
)
SELECT *, (delivered_at::DATE - shipped_at::DATE)::INT AS transit_days FROM arrivals
