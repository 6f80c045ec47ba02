SELECT batch_week, transaction_hour,
       sum(amount) OVER (PARTITION BY transaction_hour ORDER BY batch_week) AS total_sales
FROM (SELECT date_trunc('week', msg_time)::DATE AS batch_week,
             date_trunc('hour', transactionDate) AS transaction_hour, sum(totalPrice) AS amount
      FROM decoded_sales
      GROUP BY ALL)
