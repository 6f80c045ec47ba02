WITH texts AS (SELECT *, try(decode(msg_value)) AS body FROM totals_messages),
docs AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM texts)
SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
       CASE WHEN topic = 'sales_per_category' THEN doc ->> '$.productBrand' END AS productBrand,
       CASE WHEN topic = 'sales_per_day'
             AND regexp_full_match(doc ->> '$.transaction_date', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> '$.transaction_date' AS DATE) END AS transaction_date,
       CASE WHEN topic <> 'sales_per_hour' THEN NULL
            WHEN json_type(doc, '$.transaction_hour') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp((doc ->> '$.transaction_hour')::BIGINT * 1000000)
            WHEN regexp_full_match(doc ->> '$.transaction_hour',
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(doc ->> '$.transaction_hour', '([ T][\d:.]+)$', '\1Z')
                AS TIMESTAMPTZ)))
       END AS transaction_hour,
       CASE WHEN topic = 'sales_per_payment' THEN doc ->> '$.payment_method' END AS payment_method,
       CASE WHEN json_type(doc, '$.total_sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.total_sales')::DOUBLE END AS total_sales
FROM docs
WHERE topic IN ('sales_per_category', 'sales_per_day', 'sales_per_hour', 'sales_per_payment')
