SELECT year(transactionDate)::INTEGER AS year, month(transactionDate)::INTEGER AS month,
       sum(totalPrice) AS total_sales
FROM archived_sales
GROUP BY ALL
