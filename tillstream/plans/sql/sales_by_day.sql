SELECT transactionDate::DATE AS transaction_date, sum(totalPrice) AS total_sales
FROM archived_sales
GROUP BY ALL
