-- uses: normalized_sales
SELECT
    local_id,
    sum(history_copies)::BIGINT AS rows_read,
    sum(history_copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND fecha_nacimiento IS NULL) AS no_birth_date,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (kept AND porcentaje_descuento IS NULL) AS discounts_filled,
    count(*) FILTER (kept AND fecha IS NULL) AS undated_rows,
    count(*) FILTER (kept AND fecha IS NOT NULL AND edad IS NULL) AS implausible_ages
FROM (SELECT *, is_valid AND fecha_nacimiento IS NOT NULL AS kept FROM normalized_sales WHERE history_copies > 0)
GROUP BY local_id
