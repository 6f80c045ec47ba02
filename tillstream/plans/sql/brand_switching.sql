SELECT from_brand, to_brand, count(*) AS moves, count(DISTINCT customerId) AS customers,
       moves / sum(moves) OVER (PARTITION BY from_brand) AS probability
FROM purchase_steps
WHERE from_brand IS NOT NULL
GROUP BY from_brand, to_brand
