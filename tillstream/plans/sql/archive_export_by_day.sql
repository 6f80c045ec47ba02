SELECT transactionDate::DATE AS transaction_date, count(*) AS row_count,
       count(DISTINCT transactionId) AS distinct_ids, sum(totalPrice) AS total_sales,
       min(transactionDate) AS first_sale, max(transactionDate) AS last_sale
FROM archived_sales
GROUP BY ALL
