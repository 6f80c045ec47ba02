WITH texts AS (SELECT make_timestamp(epoch_us(msg_time)) AS sent, try(decode(msg_value)) AS body
               FROM txn_messages),
docs AS (SELECT sent, CASE WHEN json_valid(body) THEN body END AS doc FROM texts),
fields AS (SELECT sent, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
           FROM docs WHERE json_type(doc) = 'OBJECT')
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(sent) AS first_seen, max(sent) AS last_seen,
       field_name IN ('transactionId', 'productId', 'productName', 'productBrand', 'productPrice',
                      'productQuantity', 'totalPrice', 'customerId', 'transactionDate',
                      'paymentMethod') AS in_schema
FROM fields
GROUP BY ALL
