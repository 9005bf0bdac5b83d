-- The cleaned sales of the till feed.
-- uses: normalized_sales
SELECT * FROM normalized_sales WHERE is_valid AND received_at IS NOT NULL
