WITH pairs AS (
    SELECT s.productBrand, p.productbrand AS listed, count(*) AS sales, sum(totalPrice) AS amount
    FROM archived_sales s LEFT JOIN phone_catalog p ON s.productId = p.productid
    GROUP BY ALL)
SELECT productBrand, sum(sales)::BIGINT AS sale_count, sum(amount) AS total_sales,
       first(listed ORDER BY sales DESC, listed) FILTER (listed IS NOT NULL) AS catalog_brand,
       max(sales) FILTER (listed IS NOT NULL) / sum(sales) FILTER (listed IS NOT NULL) AS agreement,
       catalog_brand IS NOT NULL AND catalog_brand IS DISTINCT FROM productBrand AS is_misspelt
FROM pairs
GROUP BY productBrand
