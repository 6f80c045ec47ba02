SELECT msg_partition, msg_offset, transactionId,
       CASE WHEN filled = 0 THEN 'undecodable'
            WHEN filled < 10 THEN 'missing_field'
            WHEN productQuantity NOT BETWEEN 1 AND 10 THEN 'bad_quantity'
            WHEN paymentMethod NOT IN ('credit_card', 'debit_card', 'cash') THEN 'bad_payment'
            WHEN abs(totalPrice - productPrice * productQuantity) > 0.005 THEN 'bad_total'
            WHEN msg_key IS DISTINCT FROM encode(transactionId) THEN 'bad_key'
            ELSE 'ok' END AS verdict
FROM (SELECT *, list_count([transactionId, productId, productName, productBrand,
                            productPrice::VARCHAR, productQuantity::VARCHAR, totalPrice::VARCHAR,
                            customerId, transactionDate::VARCHAR, paymentMethod]) AS filled
      FROM decoded_sales)
