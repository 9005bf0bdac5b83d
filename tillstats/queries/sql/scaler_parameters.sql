-- uses: measure_values
SELECT
    measure,
    count(*) - count(x) AS n_filled,
    fill_median,
    avg(filled) AS mean,
    if(min(x) = max(x), 1, stddev_pop(filled)) AS scale
FROM (
    SELECT *, median(x) OVER (PARTITION BY measure) AS fill_median, coalesce(x, fill_median) AS filled
    FROM measure_values
)
GROUP BY measure, fill_median
