WITH judged AS (
    SELECT *, coalesce(transactionDate BETWEEN msg_time - INTERVAL 730 DAY
                                           AND msg_time + INTERVAL 5 MINUTE, false) AS trusted
    FROM decoded_sales),
views AS (
    SELECT transactionDate::DATE AS transaction_date, totalPrice AS stated FROM judged
    UNION ALL BY NAME
    SELECT if(trusted, transactionDate, msg_time)::DATE AS transaction_date,
           totalPrice AS corrected, trusted
    FROM judged)
SELECT transaction_date, coalesce(sum(stated), 0) AS stated_sales,
       coalesce(sum(corrected), 0) AS corrected_sales,
       count(*) FILTER (NOT trusted) AS redated_count
FROM views
GROUP BY transaction_date
