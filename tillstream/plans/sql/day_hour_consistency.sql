WITH days AS (SELECT transaction_date, max(total_sales) AS day_sales
              FROM usable_totals WHERE topic = 'sales_per_day' GROUP BY ALL),
hours AS (SELECT transaction_hour::DATE AS transaction_date, sum(amount) AS hour_sales,
                 count(*) AS hours
          FROM (SELECT transaction_hour, max(total_sales) AS amount
                FROM usable_totals WHERE topic = 'sales_per_hour' GROUP BY ALL)
          GROUP BY ALL)
SELECT transaction_date, day_sales, hour_sales, coalesce(hours, 0) AS hour_count,
       coalesce(day_sales, 0) - coalesce(hour_sales, 0) AS difference,
       coalesce(abs(day_sales - hour_sales) <= 0.005, false) AS consistent
FROM days FULL JOIN hours USING (transaction_date)
