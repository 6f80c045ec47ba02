SELECT topic, group_key, max(t.total_sales) AS total_sales,
       first(msg_time ORDER BY t.total_sales DESC, msg_time) AS reached_at,
       max(msg_time) AS last_seen
FROM usable_totals t
GROUP BY topic, group_key
