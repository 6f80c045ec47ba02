SELECT output_name, group_key, sum(totalPrice) AS total_sales, NULL::BIGINT AS archived_rows,
       sum(totalPrice) FILTER (msg_time < '2025-03-24') AS total_at_stop,
       NULL::BIGINT AS rows_at_stop
FROM output_keys
GROUP BY output_name, group_key
UNION ALL
SELECT 'archive', NULL, sum(totalPrice), count(*), sum(totalPrice) FILTER (msg_time < '2025-03-24'),
       count(*) FILTER (msg_time < '2025-03-24')
FROM decoded_sales
