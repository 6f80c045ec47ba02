SELECT customerId, productBrand AS to_brand,
       lag(productBrand) OVER (PARTITION BY customerId ORDER BY transactionDate, productBrand)
           AS from_brand
FROM (SELECT DISTINCT customerId, transactionDate, productBrand
      FROM archived_sales
      WHERE productQuantity > 0 AND customerId IS NOT NULL AND transactionDate IS NOT NULL
        AND productBrand IS NOT NULL)
