-- The amount of each prepared sale under every dimension in which it has a value.
-- uses: prepared_sales
SELECT *
FROM (
    SELECT
        unnest(['canal', 'local_id', 'genero', 'sku', 'sale_day', 'age_group']) AS dimension,
        unnest([
            canal, local_id::VARCHAR, genero::VARCHAR, sku, sale_day::VARCHAR,
            CASE WHEN edad >= 60 THEN 'Senior' WHEN edad < 60 THEN 'Joven' END
        ]) AS group_value,
        monto_aplicado AS x
    FROM prepared_sales
)
WHERE group_value IS NOT NULL
