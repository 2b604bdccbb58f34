WITH lives AS (
    SELECT l.deactivation_date IS NOT NULL AS cancelled,
        coalesce(l.deactivation_date::DATE, {{reporting_day}})
            - (SELECT min(i.creation_date)::DATE FROM card_instance i WHERE i.card_id = l.card_id)
            AS age
    FROM {{latest_instances}} l
),
ages AS (
    SELECT age::INT AS age_days,
        (SELECT count(*) FROM lives older WHERE older.age >= lives.age) AS n_at_risk,
        count(*) AS n_cancelled
    FROM lives
    WHERE cancelled AND age >= 0
    GROUP BY age
)
SELECT *, product(1 - n_cancelled / n_at_risk) OVER (ORDER BY age_days) AS survival FROM ages
