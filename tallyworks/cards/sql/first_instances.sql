SELECT * FROM card_instance
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY creation_date NULLS FIRST, id) = 1
