-- The gap-filled daily series of the chain, of each store and product, and of each channel in the feed.
-- uses: prepared_sales, history_sales, feed_sales
WITH totals AS (
    SELECT kind, level, sale_day, count(*) AS n_rows, sum(monto_aplicado) AS total
    FROM (
        SELECT 'chain' AS kind, '' AS level, sale_day, monto_aplicado FROM prepared_sales
        UNION ALL SELECT 'store', local_id::VARCHAR, sale_day, monto_aplicado FROM history_sales
        UNION ALL SELECT 'product', sku, sale_day, monto_aplicado FROM history_sales
        UNION ALL SELECT 'live channel', canal, sale_day, monto_aplicado FROM feed_sales
    )
    WHERE level IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT kind, level, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM totals
    GROUP BY kind, level
)
SELECT
    c.*,
    a.sale_day < c.sale_day AS is_filled,
    if(is_filled, 0, a.n_rows) AS n_rows,
    a.total + if(is_filled, (b.total - a.total) * (c.sale_day - a.sale_day) / (b.sale_day - a.sale_day), 0) AS amount,
    if(is_filled, b.sale_day - a.sale_day - 1, 0) AS gap
FROM calendar c
ASOF JOIN totals a ON c.kind = a.kind AND c.level = a.level AND c.sale_day >= a.sale_day
ASOF JOIN totals b ON c.kind = b.kind AND c.level = b.level AND c.sale_day <= b.sale_day
