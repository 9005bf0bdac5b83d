-- uses: prepared_sales
WITH busiest AS (
    SELECT local_id
    FROM prepared_sales
    WHERE local_id IS NOT NULL
    GROUP BY local_id
    ORDER BY count(*) DESC, local_id
    LIMIT 10
)
SELECT
    row_no,
    monto_aplicado,
    porcentaje_descuento,
    coalesce(edad, median(edad) OVER ()) AS edad,
    'CANAL_' || nullif(canal, min(canal) OVER ()) AS channel_feature,
    'LOCAL_' || nullif(level, min(level) OVER ()) AS store_feature
FROM (SELECT *, if(local_id IN (FROM busiest), local_id::VARCHAR, 'OTRO') AS level FROM prepared_sales)
