SELECT topic, group_key, latest AS total_sales, updated_at, greatest_sales,
       greatest_sales > latest AS is_stale, messages
FROM (SELECT topic, group_key,
             last(total_sales ORDER BY msg_time, msg_partition, msg_offset) AS latest,
             max(msg_time) AS updated_at, max(total_sales) AS greatest_sales, count(*) AS messages
      FROM usable_totals
      GROUP BY ALL)
