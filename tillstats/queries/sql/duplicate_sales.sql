-- uses: recorded_sales
SELECT row_no AS first_row_no, last_row_no, history_copies - 1 AS extra_copies, boleta, local_id, sku, monto_aplicado
FROM recorded_sales
WHERE history_copies > 1
