SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY topic), 0) AS share,
       printf('%s – %.1f%%', group_key, share * 100) AS label
FROM (SELECT topic, group_key, max(total_sales) AS total_sales
      FROM usable_totals
      WHERE topic IN ('sales_per_category', 'sales_per_payment')
      GROUP BY ALL)
