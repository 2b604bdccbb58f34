SELECT card_id, deactivation_date, creation_date,
    (deactivation_date::DATE - creation_date::DATE)::INT AS n_days_active
FROM {{latest_instances}}
WHERE deactivation_date IS NOT NULL
