WITH states AS (SELECT DISTINCT id, merchant_name, status FROM card_transactions)
SELECT 'merchant_status' AS grain, merchant_name, status, count(*) AS n FROM states GROUP BY 2, 3
UNION ALL
SELECT 'merchant', merchant_name, NULL, count(*) FROM states GROUP BY 2
UNION ALL
SELECT 'status', NULL, status, count(*) FROM states GROUP BY 3
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM states
