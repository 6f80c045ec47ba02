SELECT transaction_hour,
       printf('%d:00 - %d:00', hour(transaction_hour), hour(transaction_hour) + 1) AS hour_range,
       max(total_sales) AS total_sales
FROM usable_totals
WHERE topic = 'sales_per_hour'
GROUP BY transaction_hour
