SELECT transactionId AS message_key,
       * EXCLUDE (in_catalog)
         REPLACE (strftime(transactionDate, '%Y-%m-%d %H:%M:%S') AS transactionDate)
FROM priced_checkouts
WHERE in_catalog
