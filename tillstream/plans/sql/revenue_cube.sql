SELECT grouping(productBrand, payment_method, sale_month)::INTEGER AS rolled_up, productBrand,
       payment_method, sale_month, count(*) AS sale_count, sum(productQuantity)::BIGINT AS units,
       sum(totalPrice) AS total_sales
FROM (SELECT *, paymentMethod AS payment_method,
             date_trunc('month', transactionDate)::DATE AS sale_month
      FROM archived_sales)
GROUP BY CUBE (productBrand, payment_method, sale_month)
HAVING count(*) > 0
