SELECT customerId, row_number() OVER w AS position, total_sales,
       total_sales / nullif(sum(total_sales) OVER (), 0) AS share,
       sum(total_sales) OVER w / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM (SELECT customerId, sum(totalPrice) AS total_sales
      FROM archived_sales
      WHERE customerId IS NOT NULL AND totalPrice IS NOT NULL
      GROUP BY customerId)
WINDOW w AS (ORDER BY total_sales DESC, customerId)
