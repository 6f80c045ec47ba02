WITH favourites AS (
    SELECT customerId, first(productBrand ORDER BY sales DESC, productBrand) AS top_brand
    FROM (SELECT customerId, productBrand, count(*) AS sales
          FROM archived_sales WHERE productBrand IS NOT NULL GROUP BY ALL)
    GROUP BY customerId)
SELECT customerId, count(*) AS sale_count, sum(productQuantity)::BIGINT AS units,
       sum(totalPrice) AS total_sales, min(transactionDate) AS first_sale,
       max(transactionDate) AS last_sale, count(DISTINCT transactionDate::DATE) AS active_days,
       count(DISTINCT productBrand) AS brand_count, top_brand
FROM archived_sales LEFT JOIN favourites USING (customerId)
WHERE customerId IS NOT NULL
GROUP BY customerId, top_brand
