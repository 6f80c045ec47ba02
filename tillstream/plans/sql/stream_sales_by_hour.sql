SELECT date_trunc('hour', transactionDate) AS transaction_hour, sum(totalPrice) AS total_sales
FROM decoded_sales
GROUP BY ALL
