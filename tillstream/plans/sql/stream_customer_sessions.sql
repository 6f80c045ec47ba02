WITH steps AS (
    SELECT *, transactionDate > lag(transactionDate) OVER w + INTERVAL 30 MINUTE AS after_gap
    FROM decoded_sales
    WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
    WINDOW w AS (PARTITION BY customerId ORDER BY transactionDate)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customerId ORDER BY transactionDate)
                  AS visit
    FROM steps)
SELECT customerId, min(transactionDate) AS first_sale, max(transactionDate) AS last_sale,
       count(*) AS sale_count, sum(totalPrice) AS total_sales
FROM numbered
GROUP BY customerId, visit
