-- uses: prepared_sales
WITH sales AS (SELECT canal, local_id FROM prepared_sales WHERE canal IS NOT NULL AND local_id IS NOT NULL),
cells AS (SELECT canal, local_id, count(*) AS n_rows FROM sales GROUP BY ALL),
channels AS (SELECT canal, count(*) / sum(count(*)) OVER () AS share FROM sales GROUP BY canal),
grid AS (
    SELECT local_id, count(*) AS store_rows, unnest((SELECT list(canal) FROM channels)) AS canal
    FROM sales
    GROUP BY local_id
)
SELECT
    canal,
    local_id,
    coalesce(n_rows, 0) AS observed,
    share * store_rows AS expected,
    (observed - expected) ** 2 / expected AS contribution
FROM grid JOIN channels USING (canal) LEFT JOIN cells USING (canal, local_id)
