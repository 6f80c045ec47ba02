SELECT transactionid AS transactionId, c.transactiondate AS time_text, instant AS transactionDate
FROM timed_checkouts c
