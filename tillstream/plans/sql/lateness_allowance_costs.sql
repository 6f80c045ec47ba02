WITH allowances AS (SELECT unnest([0, 1, 5, 15, 60, 360, 1440, 10080]) AS allowance_minutes),
judged AS (
    SELECT allowance_minutes, totalPrice,
           msg_time > date_trunc('hour', transactionDate) + to_minutes(60 + allowance_minutes)
               AS late
    FROM allowances LEFT JOIN decoded_sales ON true)
SELECT allowance_minutes, count(*) FILTER (late) AS late_count,
       coalesce(sum(totalPrice) FILTER (late), 0) AS late_sales, avg(late::INTEGER) AS late_share
FROM judged
GROUP BY allowance_minutes
