WITH pairs AS (
    SELECT coalesce(s.productId, p.productid) AS id, s.msg_offset, s.productQuantity,
           CASE WHEN s.msg_offset IS NULL THEN 'unsold'
                WHEN p.productid IS NULL THEN 'unlisted' ELSE 'listed' END AS status,
           s.productName IS DISTINCT FROM p.productname AS other_name,
           s.productBrand IS DISTINCT FROM p.productbrand AS other_brand,
           s.productPrice IS DISTINCT FROM p.productprice AS other_price,
           s.productPrice - p.productprice AS price_gap
    FROM decoded_sales s FULL JOIN phone_catalog p ON s.productId = p.productid)
SELECT id AS productId, status, count(msg_offset) AS messages,
       count(*) FILTER (status = 'listed' AND other_name) AS name_mismatches,
       count(*) FILTER (status = 'listed' AND other_brand) AS brand_mismatches,
       count(*) FILTER (status = 'listed' AND other_price) AS price_mismatches,
       coalesce(sum(price_gap * productQuantity), 0) AS revenue_gap
FROM pairs
GROUP BY id, status
