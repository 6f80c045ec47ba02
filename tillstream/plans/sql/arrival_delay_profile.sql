SELECT msg_time::DATE AS arrival_date,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early'
            WHEN delay <= 60 THEN 'on_time' WHEN delay <= 3600 THEN 'minutes'
            WHEN delay <= 86400 THEN 'hours' ELSE 'days' END AS delay_class,
       count(*) AS messages, sum(totalPrice) AS total_sales, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(msg_time) - epoch_us(transactionDate)) / 1e6 AS delay FROM decoded_sales)
GROUP BY ALL
