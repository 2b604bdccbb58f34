WITH ranges AS (
    SELECT card_id, activation_date::DATE AS since,
        coalesce(deactivation_date::DATE, {{reporting_day}}) AS till
    FROM card_instance
    WHERE card_id IS NOT NULL
),
covered AS (SELECT DISTINCT card_id, since + unnest(range(till - since))::INT AS day FROM ranges),
compared AS (
    SELECT day, count(today) AS n_active,
        count(*) FILTER (yesterday IS NULL) AS n_started,
        count(*) FILTER (today IS NULL) AS n_ended
    FROM (SELECT card_id, day, true AS today FROM covered)
    FULL JOIN (SELECT card_id, day + 1 AS day, true AS yesterday FROM covered) USING (card_id, day)
    GROUP BY day
),
calendar AS (
    SELECT first_day + unnest(range({{reporting_day}} - first_day))::INT AS day
    FROM (SELECT min(day) AS first_day FROM covered)
)
SELECT day, coalesce(n_active, 0) AS n_active, coalesce(n_started, 0) AS n_started,
    coalesce(n_ended, 0) AS n_ended
FROM calendar
LEFT JOIN compared USING (day)
