SELECT msg_time, totalPrice,
       unnest(['sales_per_category', 'sales_per_payment', 'sales_per_day', 'sales_per_hour'])
           AS output_name,
       unnest([productBrand, paymentMethod, strftime(transactionDate, '%Y-%m-%d'),
               strftime(transactionDate, '%Y-%m-%d %H:00:00')]) AS group_key
FROM decoded_sales
