SELECT count(*) AS n_rows,
       count(*) - count(payment_value) AS n_missing,
       avg(payment_value) AS mean,
       quantile_cont(payment_value, 0.5) AS median,
       var_samp(payment_value) AS variance,
       quantile_cont(payment_value, 0.25) AS p25,
       quantile_cont(payment_value, 0.75) AS p75
FROM order_payments
