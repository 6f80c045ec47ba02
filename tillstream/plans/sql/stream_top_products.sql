SELECT transaction_date,
       (row_number() OVER (PARTITION BY transaction_date
                           ORDER BY total_sales DESC, productId))::INTEGER AS product_rank,
       productId, total_sales
FROM (SELECT transactionDate::DATE AS transaction_date, productId, sum(totalPrice) AS total_sales
      FROM decoded_sales
      WHERE productId IS NOT NULL AND transactionDate IS NOT NULL AND totalPrice IS NOT NULL
      GROUP BY ALL)
QUALIFY product_rank <= 5
