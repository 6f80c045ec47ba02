SELECT topic, group_key, sum(totalPrice) AS total_sales
FROM (SELECT totalPrice,
             unnest(['sales_per_category', 'sales_per_payment', 'sales_per_day', 'sales_per_hour'])
                 AS topic,
             unnest([productBrand, paymentMethod, strftime(transactionDate, '%Y-%m-%d'),
                     strftime(transactionDate, '%Y-%m-%d %H:00:00')]) AS group_key
      FROM unique_sales)
GROUP BY ALL
