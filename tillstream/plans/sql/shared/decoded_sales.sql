WITH texts AS (SELECT *, try(decode(msg_value)) AS body FROM txn_messages),
docs AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM texts)
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_key,
       doc ->> '$.transactionId' AS transactionId,
       doc ->> '$.productId' AS productId,
       doc ->> '$.productName' AS productName,
       doc ->> '$.productBrand' AS productBrand,
       CASE WHEN json_type(doc, '$.productPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.productPrice')::DOUBLE END AS productPrice,
       CASE WHEN json_type(doc, '$.productQuantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.productQuantity' AS INTEGER) END AS productQuantity,
       CASE WHEN json_type(doc, '$.totalPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.totalPrice')::DOUBLE END AS totalPrice,
       doc ->> '$.customerId' AS customerId,
       CASE WHEN json_type(doc, '$.transactionDate') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp((doc ->> '$.transactionDate')::BIGINT * 1000000)
            WHEN regexp_full_match(doc ->> '$.transactionDate',
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(doc ->> '$.transactionDate', '([ T][\d:.]+)$', '\1Z')
                AS TIMESTAMPTZ)))
       END AS transactionDate,
       doc ->> '$.paymentMethod' AS paymentMethod
FROM docs
