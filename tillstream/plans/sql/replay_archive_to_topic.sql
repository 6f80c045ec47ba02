SELECT transactionId AS message_key,
       list_count([transactionId, productId, productName, productBrand, productPrice::VARCHAR,
                   productQuantity::VARCHAR, totalPrice::VARCHAR, customerId,
                   transactionDate::VARCHAR, paymentMethod])::INTEGER AS field_count,
       * REPLACE (date_trunc('second', transactionDate) AS transactionDate)
FROM archived_sales
