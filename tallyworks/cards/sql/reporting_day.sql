SELECT greatest(max(creation_date), max(activation_date), max(deactivation_date))::DATE
FROM card_instance
