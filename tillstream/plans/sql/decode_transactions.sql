SELECT * EXCLUDE (msg_time, msg_key) FROM decoded_sales
