WITH sold AS (SELECT productBrand, transactionDate::DATE AS day, sum(totalPrice) AS amount
              FROM archived_sales
              WHERE productBrand IS NOT NULL AND transactionDate IS NOT NULL
              GROUP BY ALL),
dates AS (SELECT productBrand, month,
                 unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE
                     AS transaction_date
          FROM (SELECT DISTINCT productBrand, date_trunc('month', day)::DATE AS month FROM sold))
SELECT productBrand, transaction_date,
       coalesce(sum(amount) FILTER (day = transaction_date), 0) AS total_sales,
       coalesce(sum(amount) FILTER (transaction_date - day BETWEEN 0 AND 6), 0) / 7 AS avg_7d,
       coalesce(sum(amount) FILTER (day BETWEEN month AND transaction_date), 0) AS month_to_date
FROM dates JOIN sold USING (productBrand)
GROUP BY productBrand, transaction_date
