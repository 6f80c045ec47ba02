SELECT p.productbrand AS productBrand, p.storage, p.colour, count(*) AS sale_count,
       sum(s.productQuantity)::BIGINT AS units, sum(s.totalPrice) AS total_sales
FROM decoded_sales s LEFT JOIN phone_catalog p ON s.productId = p.productid
GROUP BY ALL
