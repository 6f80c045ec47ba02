SELECT * FROM decoded_totals
