WITH slots AS (SELECT *, strftime(transaction_hour, '%a %H') AS slot FROM trading_hours),
usual AS (SELECT *, median(total_sales) OVER (PARTITION BY slot) AS usual_sales FROM slots),
spreads AS (SELECT *, median(abs(total_sales - usual_sales)) OVER (PARTITION BY slot) AS spread
            FROM usual)
SELECT transaction_hour, total_sales, usual_sales, spread,
       0.6745 * (total_sales - usual_sales) / nullif(spread, 0) AS score,
       coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM spreads
