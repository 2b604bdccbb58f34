WITH ranges AS (
    SELECT card_id, activation_date::DATE AS since,
        coalesce(deactivation_date::DATE, {{reporting_day}}) AS till
    FROM card_instance
),
covered AS (SELECT DISTINCT card_id, since + unnest(range(till - since))::INT AS day FROM ranges),
numbered AS (
    SELECT card_id, day - (row_number() OVER (PARTITION BY card_id ORDER BY day))::INT AS spell
    FROM covered
),
spells AS (SELECT card_id, count(*) AS length FROM numbered GROUP BY card_id, spell)
SELECT card_id,
    coalesce(sum(length), 0)::INT AS n_active_days,
    count(length)::INT AS n_spells,
    coalesce(max(length), 0)::INT AS longest_spell_days
FROM (SELECT DISTINCT card_id FROM card_instance WHERE card_id IS NOT NULL)
LEFT JOIN spells USING (card_id)
GROUP BY card_id
