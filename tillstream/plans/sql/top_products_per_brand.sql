WITH products AS (
    SELECT p.productbrand AS productBrand, p.productid AS productId, p.productname AS productName,
           coalesce(sum(s.productQuantity), 0)::BIGINT AS units, sum(s.totalPrice) AS total_sales
    FROM archived_sales s JOIN phone_catalog p ON s.productId = p.productid
    WHERE s.totalPrice IS NOT NULL
    GROUP BY ALL)
SELECT productBrand,
       (row_number() OVER (PARTITION BY productBrand ORDER BY total_sales DESC, productId))::INTEGER
           AS product_rank,
       productId, productName, units, total_sales,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY productBrand), 0) AS share
FROM products
QUALIFY product_rank <= 3
