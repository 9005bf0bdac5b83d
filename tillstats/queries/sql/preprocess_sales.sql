-- uses: prepared_sales, outlier_flags, scaler_parameters
WITH scores AS (
    SELECT row_no, measure, (coalesce(x, fill_median) - mean) / scale AS z
    FROM measure_values JOIN scaler_parameters USING (measure)
),
scaled AS (
    SELECT
        row_no,
        max(z) FILTER (measure = 'monto_aplicado') AS monto_aplicado_norm,
        max(z) FILTER (measure = 'unidades') AS unidades_norm,
        max(z) FILTER (measure = 'porcentaje_descuento') AS porcentaje_descuento_norm,
        max(z) FILTER (measure = 'monto_por_unidad') AS monto_por_unidad_norm,
        max(z) FILTER (measure = 'edad') AS edad_norm,
        max(z) FILTER (measure = 'frecuencia_compra') AS frecuencia_compra_norm
    FROM scores
    GROUP BY row_no
),
flags AS (SELECT row_no, bool_or(is_outlier) AS es_outlier FROM outlier_flags GROUP BY row_no)
SELECT
    row_no,
    fecha, canal, sku, producto, unidades, porcentaje_descuento, monto_aplicado, boleta, local_id,
    codigo_cliente, run_cliente, nombres, apellidos, fecha_nacimiento, genero,
    monto_por_unidad, edad, frecuencia_compra, es_outlier, scaled.* EXCLUDE (row_no)
FROM prepared_sales JOIN flags USING (row_no) JOIN scaled USING (row_no)
