WITH stored AS (
    SELECT * FROM archived_sales
    WHERE transactionId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY
        productId DESC NULLS LAST, productName DESC NULLS LAST, productBrand DESC NULLS LAST,
        productPrice DESC NULLS LAST, productQuantity DESC NULLS LAST, totalPrice DESC NULLS LAST,
        customerId DESC NULLS LAST, transactionDate DESC NULLS LAST,
        paymentMethod DESC NULLS LAST) = 1),
newest AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, msg_key) FROM decoded_sales
    WHERE transactionId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transactionId
                               ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN newest USING (transactionId)
UNION ALL
SELECT *, 'replaced' FROM newest SEMI JOIN stored USING (transactionId)
UNION ALL
SELECT *, 'inserted' FROM newest ANTI JOIN stored USING (transactionId)
