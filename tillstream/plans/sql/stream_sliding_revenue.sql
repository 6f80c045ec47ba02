SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, productBrand,
       count(*) AS sale_count, sum(totalPrice) AS total_sales
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, transactionDate)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM decoded_sales
      WHERE transactionDate IS NOT NULL)
GROUP BY window_start, productBrand
