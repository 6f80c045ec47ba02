SELECT *, count(*) AS copies FROM archived_sales WHERE transactionId IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM archived_sales WHERE transactionId IS NULL
