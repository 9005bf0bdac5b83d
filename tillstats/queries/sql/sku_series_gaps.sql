-- uses: filled_series
SELECT
    level AS sku,
    min(sale_day) AS first_day,
    max(sale_day) AS last_day,
    count(*)::INTEGER AS n_days,
    (count(*) FILTER (is_filled))::INTEGER AS n_filled,
    max(gap)::INTEGER AS longest_gap,
    first(sale_day ORDER BY gap DESC, sale_day) FILTER (is_filled) AS longest_gap_start,
    avg(amount) AS daily_mean
FROM filled_series
WHERE kind = 'product'
GROUP BY level
