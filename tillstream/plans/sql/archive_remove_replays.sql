SELECT * FROM unique_sales
