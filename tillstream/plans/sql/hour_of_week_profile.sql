SELECT weekday, hour_of_day, printf('%d:00 - %d:00', hour_of_day, hour_of_day + 1) AS hour_range,
       coalesce(sum(h.sale_count), 0)::BIGINT AS sale_count,
       coalesce(sum(h.total_sales), 0) AS total_sales, count(transaction_hour) AS trading_days,
       avg(h.total_sales) AS avg_sales
FROM (SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour_of_day
      FROM range(168) slots(n))
LEFT JOIN trading_hours h
       ON isodow(transaction_hour) = weekday AND hour(transaction_hour) = hour_of_day
GROUP BY weekday, hour_of_day
