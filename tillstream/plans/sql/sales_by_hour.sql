SELECT date_trunc('hour', transactionDate) AS transaction_hour, sum(totalPrice) AS total_sales
FROM archived_sales
GROUP BY ALL
