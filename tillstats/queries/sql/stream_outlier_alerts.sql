-- uses: feed_sales, outlier_limits
SELECT
    fecha, local_id, boleta, sku, measure, observed,
    if(observed < lower_limit, 'low', 'high') AS side,
    if(observed < lower_limit, lower_limit, upper_limit) AS crossed_limit
FROM (
    SELECT
        *,
        unnest(['monto_aplicado', 'porcentaje_descuento']) AS measure,
        unnest([monto_aplicado, porcentaje_descuento]) AS observed
    FROM feed_sales
)
JOIN outlier_limits USING (measure)
WHERE observed NOT BETWEEN lower_limit - 1e-9 AND upper_limit + 1e-9
