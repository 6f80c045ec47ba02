WITH done AS (SELECT DISTINCT * FROM output_commits WHERE committed_at IS NOT NULL),
owed AS (
    SELECT *, unnest(['archive', 'sales_per_category', 'sales_per_day', 'sales_per_hour',
                      'sales_per_payment']) AS output_name
    FROM decoded_sales),
covers AS (
    SELECT output_name, msg_partition, msg_offset, count(*) AS commits
    FROM owed JOIN done USING (output_name, msg_partition)
    WHERE start_offset <= msg_offset AND msg_offset < end_offset
    GROUP BY ALL),
ends AS (SELECT output_name, msg_partition, max(end_offset) AS reached FROM done GROUP BY ALL)
SELECT output_name, msg_time::DATE AS arrival_date,
       CASE WHEN commits = 1 THEN 'once' WHEN commits > 1 THEN 'repeated'
            WHEN reached > msg_offset THEN 'skipped' ELSE 'pending' END AS delivery,
       count(*) AS records, coalesce(sum(totalPrice), 0) AS total_sales
FROM owed
LEFT JOIN covers USING (output_name, msg_partition, msg_offset)
LEFT JOIN ends USING (output_name, msg_partition)
GROUP BY ALL
