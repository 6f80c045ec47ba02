SELECT * FROM priced_checkouts
