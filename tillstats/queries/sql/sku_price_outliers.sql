WITH priced AS (
    SELECT
        row_no,
        sku,
        monto_aplicado / unidades AS monto_por_unidad,
        quantile_cont(monto_aplicado / unidades, 0.25) OVER (PARTITION BY sku) AS q1,
        quantile_cont(monto_aplicado / unidades, 0.75) OVER (PARTITION BY sku) AS q3
    FROM ventas
    WHERE unidades > 0 AND monto_aplicado > 0 AND isfinite(monto_aplicado) AND sku IS NOT NULL
)
SELECT
    row_no,
    sku,
    monto_por_unidad,
    q1 - 1.5 * (q3 - q1) AS lower_limit,
    q3 + 1.5 * (q3 - q1) AS upper_limit,
    if(monto_por_unidad < q1, 'low', 'high') AS side
FROM priced
WHERE monto_por_unidad NOT BETWEEN lower_limit - 1e-9 AND upper_limit + 1e-9
