WITH pooled AS (SELECT true AS archived, * FROM archived_sales
                UNION ALL BY NAME
                SELECT false AS archived, * FROM decoded_sales)
SELECT transactionDate::DATE AS transaction_date, productBrand,
       sum(totalPrice) FILTER (archived) AS previous_sales,
       sum(totalPrice) FILTER (NOT archived) AS added_sales, sum(totalPrice) AS total_sales,
       CASE WHEN bool_and(archived) THEN 'kept'
            WHEN bool_or(archived) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM pooled
GROUP BY ALL
