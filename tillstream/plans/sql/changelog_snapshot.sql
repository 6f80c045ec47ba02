SELECT topic, group_key, max(total_sales) AS total_sales FROM usable_totals GROUP BY ALL
