-- uses: prepared_sales
WITH ranked AS (
    SELECT
        *,
        monto_aplicado - avg(monto_aplicado) OVER store AS deviation,
        rank() OVER (store ORDER BY monto_aplicado) + count(*) OVER (store ORDER BY monto_aplicado) AS amount_rank,
        rank() OVER (store ORDER BY porcentaje_descuento) + count(*) OVER (store ORDER BY porcentaje_descuento)
            AS discount_rank
    FROM prepared_sales
    WHERE local_id IS NOT NULL
    WINDOW store AS (PARTITION BY local_id)
)
SELECT
    local_id,
    count(*) AS n,
    avg(monto_aplicado) AS mean,
    median(monto_aplicado) AS median,
    stddev_pop(monto_aplicado) AS std_pop,
    if(std_pop > 0, avg(deviation ** 3) / std_pop ** 3, NULL) AS skewness,
    if(std_pop > 0, avg(deviation ** 4) / std_pop ** 4 - 3, NULL) AS kurtosis,
    quantile_cont(monto_aplicado, 0.05) AS p5,
    quantile_cont(monto_aplicado, 0.95) AS p95,
    if(count(porcentaje_descuento) > 3, nullif(corr(amount_rank, discount_rank), 'NaN'), 0) AS rho
FROM ranked
GROUP BY local_id
