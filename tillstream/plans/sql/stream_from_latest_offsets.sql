SELECT msg_partition, msg_offset, msg_time, transactionId, transactionDate, totalPrice
FROM decoded_sales
QUALIFY coalesce(msg_offset > max(msg_offset) FILTER (msg_time < '2025-03-24')
                              OVER (PARTITION BY msg_partition), true)
