WITH placed AS (
    SELECT *, (SELECT last(checkpoint_id ORDER BY started_at, start_id)
               FROM totals_starts s
               WHERE s.topic = t.topic AND epoch_us(started_at) <= epoch_us(msg_time)) AS used
    FROM usable_totals t
    QUALIFY row_number() OVER (PARTITION BY topic, group_key, used
                               ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT topic, group_key, count(*) AS checkpoints,
       last(total_sales ORDER BY msg_time, msg_partition, msg_offset) AS latest_sales,
       sum(total_sales) AS lifetime_sales
FROM placed
GROUP BY ALL
