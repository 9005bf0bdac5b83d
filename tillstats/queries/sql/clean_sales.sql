-- uses: history_sales
SELECT
    row_no,
    fecha, canal, sku, producto, unidades, porcentaje_descuento, monto_aplicado, boleta, local_id,
    codigo_cliente, run_cliente, nombres, apellidos, fecha_nacimiento, genero
FROM history_sales
