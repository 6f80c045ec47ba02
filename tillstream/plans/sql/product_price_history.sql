WITH prices AS (
    SELECT productId, transactionDate::DATE AS day, productPrice, count(*) AS sales
    FROM archived_sales
    WHERE productQuantity > 0 AND productId IS NOT NULL AND productPrice IS NOT NULL
      AND transactionDate IS NOT NULL
    GROUP BY ALL),
daily AS (SELECT productId, day, first(productPrice ORDER BY sales DESC, productPrice) AS price
          FROM prices GROUP BY ALL),
runs AS (SELECT *, row_number() OVER (PARTITION BY productId ORDER BY day)
                   - row_number() OVER (PARTITION BY productId, price ORDER BY day) AS run
         FROM daily)
SELECT productId, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY productId ORDER BY min(day)) AS valid_to,
       price AS productPrice, count(*) AS selling_days
FROM runs
GROUP BY productId, price, run
