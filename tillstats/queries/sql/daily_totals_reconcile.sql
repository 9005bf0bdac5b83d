-- uses: history_sales, feed_sales
WITH totals AS (
    SELECT
        side, local_id, sale_day,
        unnest(['n_rows', 'total_units', 'total_amount']) AS field_name,
        unnest([count(*), sum(unidades), sum(monto_aplicado)]::DOUBLE[]) AS x
    FROM (SELECT 'history' AS side, * FROM history_sales UNION ALL SELECT 'feed', * FROM feed_sales)
    WHERE local_id IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY side, local_id, sale_day
),
spans AS (SELECT min(sale_day) AS first_day, max(sale_day) AS last_day FROM totals GROUP BY side)
SELECT
    local_id, sale_day, field_name,
    max(x) FILTER (side = 'history') AS history_value,
    max(x) FILTER (side = 'feed') AS feed_value,
    if(count(*) = 2, 'changed', 'only_' || max(side)) AS difference
FROM totals
WHERE sale_day BETWEEN (SELECT max(first_day) FROM spans) AND (SELECT min(last_day) FROM spans)
    AND (SELECT count(*) FROM spans) = 2
GROUP BY local_id, sale_day, field_name
HAVING count(*) = 1 OR max(x) - min(x) > 0.005
