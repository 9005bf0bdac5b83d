-- The cleaned sales of the history.
-- uses: normalized_sales
SELECT * FROM normalized_sales WHERE is_valid AND row_no IS NOT NULL
