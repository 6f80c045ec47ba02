SELECT paymentMethod AS payment_method, sum(totalPrice) AS total_sales
FROM decoded_sales
GROUP BY ALL
