SELECT transactionId, productPrice, productQuantity, totalPrice AS stated_total,
       productPrice * productQuantity AS totalPrice
FROM archived_sales
