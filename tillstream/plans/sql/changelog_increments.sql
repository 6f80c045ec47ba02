SELECT topic, msg_partition, msg_offset, group_key, total_sales,
       total_sales - lag(total_sales, 1, 0) OVER w AS sales_change,
       coalesce(total_sales < lag(total_sales) OVER w, false) AS fell
FROM usable_totals
WINDOW w AS (PARTITION BY topic, group_key ORDER BY msg_time, msg_partition, msg_offset)
