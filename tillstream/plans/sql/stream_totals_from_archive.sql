WITH pooled AS (
    SELECT productBrand, totalPrice, 'opening' AS part FROM archived_sales
    UNION ALL
    SELECT productBrand, totalPrice,
           CASE WHEN transactionId IN (SELECT transactionId FROM archived_sales)
                THEN 'skipped' ELSE 'added' END
    FROM decoded_sales)
SELECT productBrand, coalesce(sum(totalPrice) FILTER (part = 'opening'), 0) AS opening_sales,
       count(*) FILTER (part = 'skipped') AS skipped_count,
       count(*) FILTER (part = 'added') AS added_count,
       coalesce(sum(totalPrice) FILTER (part <> 'skipped'), 0) AS total_sales
FROM pooled
GROUP BY productBrand
