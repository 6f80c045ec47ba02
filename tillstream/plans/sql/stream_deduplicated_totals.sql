SELECT transactionDate::DATE AS transaction_date, productBrand, count(*) AS sale_count,
       coalesce(sum(totalPrice), 0) AS total_sales
FROM (SELECT * FROM decoded_sales
      WHERE transactionId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transactionId
                                 ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
GROUP BY ALL
