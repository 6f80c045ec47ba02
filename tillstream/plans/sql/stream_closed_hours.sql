SELECT transaction_hour, count(*) FILTER (NOT late) AS sale_count,
       coalesce(sum(totalPrice) FILTER (NOT late), 0) AS total_sales,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(totalPrice) FILTER (late), 0) AS late_sales
FROM (SELECT totalPrice, date_trunc('hour', transactionDate) AS transaction_hour,
             coalesce(msg_time > transaction_hour + INTERVAL 61 MINUTE, true) AS late
      FROM decoded_sales)
GROUP BY transaction_hour
