SELECT productBrand, count(*) AS count FROM archived_sales GROUP BY ALL
