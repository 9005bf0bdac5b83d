-- Every distinct sale of the history and the feed, valid or not, with where its copies are.
WITH recorded AS (
    SELECT * REPLACE (
        if(isfinite(porcentaje_descuento), porcentaje_descuento, NULL) AS porcentaje_descuento,
        if(isfinite(monto_aplicado), monto_aplicado, NULL) AS monto_aplicado
    )
    FROM (SELECT * FROM ventas UNION ALL BY NAME SELECT * FROM ventas_feed)
)
SELECT
    fecha, canal, sku, producto, unidades, porcentaje_descuento, monto_aplicado, boleta, local_id,
    codigo_cliente, run_cliente, nombres, apellidos, fecha_nacimiento, genero,
    coalesce(unidades > 0 AND monto_aplicado > 0, false) AS is_valid,
    min(row_no) AS row_no,
    max(row_no) AS last_row_no,
    count(row_no) AS history_copies,
    min(received_at) AS received_at
FROM recorded
GROUP BY ALL
