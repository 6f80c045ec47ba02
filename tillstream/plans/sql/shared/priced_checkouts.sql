SELECT c.transactionid AS transactionId, c.productid AS productId, p.productname AS productName,
       p.productbrand AS productBrand, p.productprice AS productPrice,
       c.productquantity AS productQuantity, p.productprice * c.productquantity AS totalPrice,
       c.customerid AS customerId, c.instant AS transactionDate,
       c.paymentmethod AS paymentMethod, p.productid IS NOT NULL AS in_catalog
FROM timed_checkouts c LEFT JOIN phone_catalog p ON c.productid = p.productid
