-- uses: prepared_sales
SELECT
    codigo_cliente,
    count(*) AS n_rows,
    frecuencia_compra,
    avg(porcentaje_descuento) AS mean_discount,
    sum(monto_aplicado) AS total_amount,
    min(fecha) AS first_sale,
    max(fecha) AS last_sale
FROM prepared_sales
WHERE codigo_cliente IS NOT NULL
GROUP BY ALL
