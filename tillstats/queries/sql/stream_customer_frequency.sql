-- uses: normalized_sales
SELECT
    codigo_cliente,
    count(fecha) AS frecuencia_compra,
    count(*) - count(row_no) AS new_rows,
    avg(porcentaje_descuento) AS mean_discount
FROM normalized_sales
WHERE is_valid AND codigo_cliente IS NOT NULL
GROUP BY codigo_cliente
