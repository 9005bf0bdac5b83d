-- uses: feed_sales
SELECT
    local_id,
    count(*) AS n,
    avg(monto_aplicado) AS mean,
    stddev_pop(monto_aplicado) AS std_pop,
    if(std_pop > 0, avg(deviation ** 3) / std_pop ** 3, NULL) AS skewness,
    if(std_pop > 0, avg(deviation ** 4) / std_pop ** 4 - 3, NULL) AS kurtosis,
    min(monto_aplicado) AS minimum,
    max(monto_aplicado) AS maximum
FROM (SELECT *, monto_aplicado - avg(monto_aplicado) OVER (PARTITION BY local_id) AS deviation FROM feed_sales)
WHERE local_id IS NOT NULL
GROUP BY local_id
