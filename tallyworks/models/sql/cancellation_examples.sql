WITH lives AS (
    SELECT c.id AS card_id,
        (SELECT max(creation_date)::DATE FROM card) - c.creation_date::DATE AS age,
        l.deactivation_date::DATE - c.creation_date::DATE AS ended
    FROM card c LEFT JOIN {{latest_instances}} l ON l.card_id = c.id
)
SELECT card_id,
    CASE WHEN age >= 300 THEN 'train' WHEN age >= 180 THEN 'test' ELSE 'new' END AS split,
    CASE WHEN age >= 180 THEN coalesce(ended <= 180, false) END AS label
FROM lives
WHERE age >= 30 AND coalesce(ended > 30, true)
