WITH sent AS (SELECT *, msg_time::DATE AS sent_on FROM usable_totals
              WHERE topic IN ('sales_per_category', 'sales_per_payment')),
spans AS (SELECT topic, group_key, min(sent_on) AS first_day,
                 max(max(sent_on)) OVER (PARTITION BY topic) AS last_day
          FROM sent GROUP BY topic, group_key),
days AS (SELECT topic, group_key,
                unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS as_of_date
         FROM spans),
shown AS (SELECT topic, group_key, as_of_date, max(total_sales) AS total_sales,
                 last(total_sales ORDER BY msg_time, msg_partition, msg_offset) AS latest_sales
          FROM days JOIN sent USING (topic, group_key)
          WHERE sent_on <= as_of_date
          GROUP BY topic, group_key, as_of_date)
SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY topic, as_of_date), 0) AS share
FROM shown
