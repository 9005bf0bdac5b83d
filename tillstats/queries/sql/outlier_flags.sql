-- Each amount and discount of the prepared sales against the limits of its measure.
-- uses: measure_values
SELECT
    *,
    quantile_cont(x, 0.25) OVER (PARTITION BY measure) AS q1,
    quantile_cont(x, 0.75) OVER (PARTITION BY measure) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_limit,
    q3 + 1.5 * (q3 - q1) AS upper_limit,
    coalesce(x < lower_limit - 1e-9 OR x > upper_limit + 1e-9, false) AS is_outlier
FROM measure_values
WHERE measure IN ('monto_aplicado', 'porcentaje_descuento')
