WITH published AS (SELECT transaction_date, max(total_sales) AS published_sales
                   FROM usable_totals WHERE topic = 'sales_per_day' GROUP BY ALL),
archived AS (SELECT transactionDate::DATE AS transaction_date, sum(totalPrice) AS with_copies
             FROM archived_sales GROUP BY ALL),
cleaned AS (SELECT transactionDate::DATE AS transaction_date, sum(totalPrice) AS without_copies
            FROM unique_sales GROUP BY ALL)
SELECT transaction_date, published_sales, with_copies AS archived_sales,
       without_copies AS unique_sales, published_sales - without_copies AS difference
FROM archived JOIN cleaned USING (transaction_date) FULL JOIN published USING (transaction_date)
