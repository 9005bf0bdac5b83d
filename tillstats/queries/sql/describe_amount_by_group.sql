-- uses: amounts_by_dimension
SELECT
    dimension,
    group_value,
    count(x) AS n,
    avg(x) AS mean,
    quantile_cont(x, 0.5) AS median,
    stddev_samp(x) AS std,
    CASE WHEN count(x) >= 3 AND min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness,
    CASE WHEN count(x) >= 4 AND min(x) = max(x) THEN 0 ELSE kurtosis(x) END AS kurtosis,
    min(x) AS minimum,
    quantile_cont(x, 0.05) AS p5,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95,
    max(x) AS maximum,
    100 * stddev_samp(x) / (avg(x) + 1e-10) AS cv_pct
FROM amounts_by_dimension
WHERE dimension IN ('canal', 'local_id', 'genero', 'sale_day')
GROUP BY dimension, group_value
