WITH texts AS (
    SELECT column_name, x AS text
    FROM ventas UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        fecha, canal, sku, producto, codigo_cliente, run_cliente, nombres, apellidos, fecha_nacimiento
    ))
),
wholes AS (
    SELECT column_name, x AS whole, x::DOUBLE AS number
    FROM ventas UNPIVOT INCLUDE NULLS (x FOR column_name IN (unidades, boleta, local_id, genero))
),
fractions AS (
    SELECT column_name, if(isfinite(x), x, NULL) AS number
    FROM ventas UNPIVOT INCLUDE NULLS (x FOR column_name IN (porcentaje_descuento, monto_aplicado))
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) - count(text) - count(number) AS n_null,
    greatest(count(DISTINCT text), count(DISTINCT whole), count(DISTINCT number)) AS n_distinct,
    n_distinct = 1 AS is_constant,
    min(number) AS minimum,
    max(number) AS maximum
FROM (FROM texts UNION ALL BY NAME FROM wholes UNION ALL BY NAME FROM fractions)
GROUP BY column_name
