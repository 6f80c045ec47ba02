SELECT local_date, count(*) AS sale_count, sum(totalPrice) AS total_sales,
       count(*) FILTER (local_date <> transactionDate::DATE) AS moved_count
FROM (SELECT *, timezone('Europe/Lisbon', timezone('UTC', transactionDate))::DATE AS local_date
      FROM archived_sales)
GROUP BY local_date
