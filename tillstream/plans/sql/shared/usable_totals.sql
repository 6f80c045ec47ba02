SELECT *, coalesce(productBrand, payment_method, strftime(transaction_date, '%Y-%m-%d'),
                   strftime(transaction_hour, '%Y-%m-%d %H:%M:%S')) AS group_key
FROM decoded_totals
WHERE group_key IS NOT NULL AND total_sales IS NOT NULL
