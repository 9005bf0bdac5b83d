-- The cleaned sales that have a birth date, with discounts filled and measures derived.
-- uses: history_sales
SELECT
    * REPLACE (
        coalesce(porcentaje_descuento, (SELECT median(porcentaje_descuento) FROM history_sales))
            AS porcentaje_descuento
    ),
    monto_aplicado / unidades AS monto_por_unidad,
    if(codigo_cliente IS NULL, NULL, count(fecha) OVER (PARTITION BY codigo_cliente)) AS frecuencia_compra
FROM history_sales
WHERE fecha_nacimiento IS NOT NULL
