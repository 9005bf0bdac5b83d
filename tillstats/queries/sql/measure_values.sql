-- One row per prepared sale and measure.
-- uses: prepared_sales
SELECT
    row_no,
    unnest(['monto_aplicado', 'unidades', 'porcentaje_descuento', 'monto_por_unidad', 'edad', 'frecuencia_compra'])
        AS measure,
    unnest([monto_aplicado, unidades, porcentaje_descuento, monto_por_unidad, edad, frecuencia_compra]::DOUBLE[]) AS x
FROM prepared_sales
