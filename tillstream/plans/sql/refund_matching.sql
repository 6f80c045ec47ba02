WITH refunds AS (SELECT * FROM archived_sales WHERE productQuantity < 0),
purchases AS (SELECT customerId, productId, transactionDate, max(transactionId) AS transactionId
              FROM archived_sales
              WHERE productQuantity > 0 AND transactionId IS NOT NULL
              GROUP BY ALL)
SELECT r.transactionId AS refund_id, r.customerId, r.productId, r.transactionDate AS refund_time,
       r.totalPrice AS refund_total, p.transactionId AS purchase_id,
       p.transactionDate AS purchase_time
FROM refunds r
ASOF LEFT JOIN purchases p ON r.customerId = p.customerId AND r.productId = p.productId
                          AND r.transactionDate >= p.transactionDate
