-- uses: normalized_sales
SELECT
    sale_day,
    count(row_no) AS history_rows,
    count(*) - count(row_no) AS inserted_rows,
    sum(monto_aplicado) AS total_amount
FROM normalized_sales
WHERE is_valid
GROUP BY sale_day
