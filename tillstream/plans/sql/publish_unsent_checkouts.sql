SELECT * EXCLUDE (in_catalog) REPLACE (date_trunc('second', transactionDate) AS transactionDate)
FROM priced_checkouts c
WHERE in_catalog AND NOT EXISTS (FROM decoded_sales s WHERE s.transactionId = c.transactionId)
