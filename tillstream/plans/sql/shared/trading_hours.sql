SELECT transaction_hour, count(transactionDate) AS sale_count,
       coalesce(sum(totalPrice), 0) AS total_sales
FROM (SELECT day + to_hours(unnest(range(24))) AS transaction_hour
      FROM (SELECT DISTINCT transactionDate::DATE AS day FROM archived_sales)
      WHERE day IS NOT NULL)
LEFT JOIN archived_sales ON date_trunc('hour', transactionDate) = transaction_hour
GROUP BY transaction_hour
