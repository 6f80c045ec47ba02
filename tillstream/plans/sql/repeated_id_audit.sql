WITH pooled AS (SELECT true AS archived, * FROM archived_sales
                UNION ALL BY NAME
                SELECT false AS archived, * FROM decoded_sales)
SELECT transactionId, count(*) FILTER (archived) AS archived_rows,
       count(*) FILTER (NOT archived) AS topic_rows,
       count(DISTINCT row(productId, productName, productBrand, productPrice, productQuantity,
                          totalPrice, customerId, transactionDate, paymentMethod)) AS versions,
       min(totalPrice) AS min_total, max(totalPrice) AS max_total, sum(totalPrice) AS counted_sales
FROM pooled
WHERE transactionId IS NOT NULL
GROUP BY transactionId
HAVING count(*) > 1
