WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY productId) AS owners
    FROM (SELECT DISTINCT customerId, productId FROM archived_sales
          WHERE productQuantity > 0 AND customerId IS NOT NULL AND productId IS NOT NULL))
SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS customers,
       a.owners AS customers_a, b.owners AS customers_b,
       count(*) * (SELECT count(DISTINCT customerId) FROM owned) / (a.owners * b.owners) AS lift
FROM owned a JOIN owned b ON a.customerId = b.customerId AND a.productId < b.productId
GROUP BY a.productId, b.productId, a.owners, b.owners
HAVING count(*) >= 2
