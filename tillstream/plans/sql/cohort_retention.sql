WITH purchases AS (
    SELECT customerId, totalPrice, date_trunc('month', transactionDate)::DATE AS month,
           min(month) OVER (PARTITION BY customerId) AS cohort_month
    FROM archived_sales
    WHERE productQuantity > 0 AND customerId IS NOT NULL AND transactionDate IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customerId) AS cohort_size
          FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customerId) AS customers, cohort_size, customers / cohort_size AS retention,
       coalesce(sum(totalPrice), 0) AS total_sales
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
