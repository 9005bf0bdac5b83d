SELECT
    row_no,
    local_id,
    monto_aplicado,
    rank() OVER (ORDER BY monto_aplicado) + (count(*) OVER (PARTITION BY monto_aplicado) - 1) / 2 AS average_rank,
    count(*) OVER (PARTITION BY monto_aplicado) AS tie_size,
    CASE WHEN local_id IS NOT NULL THEN
        rank() OVER (PARTITION BY local_id ORDER BY monto_aplicado)
        + (count(*) OVER (PARTITION BY local_id, monto_aplicado) - 1) / 2
    END AS store_rank
FROM ventas
WHERE unidades > 0 AND monto_aplicado > 0 AND isfinite(monto_aplicado)
