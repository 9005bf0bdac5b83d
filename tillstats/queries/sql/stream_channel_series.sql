-- uses: filled_series
SELECT level AS canal, sale_day, amount, is_filled FROM filled_series WHERE kind = 'live channel'
