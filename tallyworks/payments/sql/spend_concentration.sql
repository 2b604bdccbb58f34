WITH cards AS (
    SELECT card_id, sum(usd) AS spent
    FROM {{valued_payments}}
    WHERE card_id IS NOT NULL AND usd IS NOT NULL
    GROUP BY card_id
),
ranked AS (
    SELECT spent,
        (row_number() OVER (ORDER BY spent DESC, card_id) - 1) * 100 // count(*) OVER () + 1 AS band
    FROM cards
)
SELECT band::INT AS band, count(*) AS n_cards, min(spent) AS least_spent, sum(spent) AS total_usd,
    sum(sum(spent)) OVER (ORDER BY band) / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY ranked.band
