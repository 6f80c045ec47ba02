SELECT productBrand, sum(totalPrice) AS total_sales FROM archived_sales GROUP BY ALL
