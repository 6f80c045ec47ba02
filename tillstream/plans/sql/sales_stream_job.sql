SELECT output_name, group_key, sum(totalPrice) AS total_sales, NULL::BIGINT AS archived_rows
FROM output_keys
GROUP BY output_name, group_key
UNION ALL
SELECT 'archive', NULL, sum(totalPrice), count(*) FROM decoded_sales
