WITH months AS (
    SELECT date_trunc('month', transactionDate)::DATE AS sale_month, productBrand,
           sum(totalPrice) AS total_sales
    FROM archived_sales
    WHERE productBrand IS NOT NULL AND transactionDate IS NOT NULL AND totalPrice IS NOT NULL
    GROUP BY ALL)
SELECT m.*, m.total_sales / nullif(sum(m.total_sales) OVER (PARTITION BY m.sale_month), 0) AS share,
       (rank() OVER (PARTITION BY m.sale_month ORDER BY m.total_sales DESC))::INTEGER AS brand_rank,
       p.total_sales AS previous_sales,
       CASE WHEN p.total_sales > 0 THEN (m.total_sales - p.total_sales) / p.total_sales END
           AS growth
FROM months m
LEFT JOIN months p
       ON p.productBrand = m.productBrand AND p.sale_month + INTERVAL 1 MONTH = m.sale_month
