-- uses: feed_sales
SELECT
    local_id,
    sale_day,
    count(*) FILTER (NOT is_late) AS n_rows,
    sum(if(is_late, 0, monto_aplicado)) AS total_amount,
    count(*) FILTER (is_late) AS late_rows,
    sum(if(is_late, monto_aplicado, 0)) AS late_amount
FROM (SELECT *, timezone('America/Santiago', received_at)::DATE - sale_day > 1 AS is_late FROM feed_sales)
WHERE local_id IS NOT NULL AND sale_day IS NOT NULL
GROUP BY local_id, sale_day
