-- uses: store_daily_filled
WITH centred AS (
    SELECT
        local_id,
        sale_day,
        amount - avg(amount) OVER store AS e,
        if(min(amount) OVER store < max(amount) OVER store, var_pop(amount) OVER store * count(*) OVER store, NULL)
            AS squares,
        least(30, count(*) OVER store // 2 - 1) AS max_lag
    FROM store_daily_filled
    WINDOW store AS (PARTITION BY local_id)
)
SELECT a.local_id, a.lag_days, sum(a.e * b.e / a.squares) AS acf
FROM (SELECT *, unnest(range(max_lag + 1))::INTEGER AS lag_days FROM centred WHERE max_lag >= 1) a
JOIN centred b ON b.local_id = a.local_id AND b.sale_day = a.sale_day + a.lag_days
GROUP BY ALL
