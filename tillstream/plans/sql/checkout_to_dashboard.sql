WITH keyed AS (
    SELECT totalPrice,
           unnest(['sales_per_category', 'sales_per_payment', 'sales_per_day', 'sales_per_hour'])
               AS topic,
           unnest([productBrand, paymentMethod, strftime(transactionDate, '%Y-%m-%d'),
                   strftime(transactionDate, '%Y-%m-%d %H:00:00')]) AS group_key
    FROM priced_checkouts
    WHERE totalPrice > 0),
snapshot AS (SELECT topic, group_key, sum(totalPrice) AS total_sales
             FROM keyed WHERE group_key IS NOT NULL GROUP BY ALL)
SELECT topic, group_key,
       (row_number() OVER (PARTITION BY topic ORDER BY group_key))::INTEGER AS position,
       total_sales,
       CASE WHEN topic IN ('sales_per_category', 'sales_per_payment')
            THEN total_sales / nullif(sum(total_sales) OVER (PARTITION BY topic), 0) END AS share,
       CASE WHEN topic = 'sales_per_hour'
            THEN printf('%d:00 - %d:00', hour(group_key::TIMESTAMP), hour(group_key::TIMESTAMP) + 1)
            ELSE printf('%s – %.1f%%', group_key, share * 100) END AS label
FROM snapshot
