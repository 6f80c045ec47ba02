WITH pooled AS (SELECT 'txn_messages' AS source_table, * FROM txn_messages
                UNION ALL BY NAME
                SELECT 'totals_messages' AS source_table, * FROM totals_messages),
steps AS (SELECT *, msg_offset - lag(msg_offset) OVER w AS step,
                 msg_time < lag(msg_time) OVER w AS reverses
          FROM pooled
          WINDOW w AS (PARTITION BY source_table, topic, msg_partition ORDER BY msg_offset))
SELECT source_table, topic, msg_partition, count(*) AS records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (reverses) AS time_reversals
FROM steps
GROUP BY ALL
