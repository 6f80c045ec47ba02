SELECT transactionid AS transactionId, productid AS productId, productname AS productName,
       productbrand AS productBrand, productprice AS productPrice,
       productquantity AS productQuantity, totalprice AS totalPrice, customerid AS customerId,
       make_timestamp(epoch_us(transactiondate)) AS transactionDate, paymentmethod AS paymentMethod
FROM txn_archive
