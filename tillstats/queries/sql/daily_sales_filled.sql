-- uses: filled_series
SELECT sale_day, n_rows, amount, is_filled FROM filled_series WHERE kind = 'chain'
