-- uses: filled_series
SELECT level::BIGINT AS local_id, sale_day, amount, is_filled FROM filled_series WHERE kind = 'store'
