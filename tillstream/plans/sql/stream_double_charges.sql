WITH charges AS (
    SELECT DISTINCT transactionId, customerId, productId, productQuantity, transactionDate
    FROM decoded_sales
    WHERE productQuantity > 0)
SELECT c.*, count(DISTINCT e.transactionId) AS earlier_ids
FROM charges c
JOIN charges e ON e.customerId = c.customerId AND e.productId = c.productId
              AND e.productQuantity = c.productQuantity AND e.transactionId <> c.transactionId
WHERE e.transactionDate BETWEEN c.transactionDate - INTERVAL 60 SECOND AND c.transactionDate
  AND (e.transactionDate < c.transactionDate OR e.transactionId < c.transactionId)
GROUP BY ALL
