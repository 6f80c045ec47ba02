SELECT (row_number() OVER (ORDER BY transaction_date))::INTEGER AS position, transaction_date,
       max(total_sales) AS total_sales
FROM usable_totals
WHERE topic = 'sales_per_day'
GROUP BY transaction_date
