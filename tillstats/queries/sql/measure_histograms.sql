-- uses: measure_values
WITH layouts AS (
    SELECT
        measure,
        avg(x) AS mean,
        median(x) AS median,
        if(min(x) = max(x), 0.5, 0) AS padding,
        min(x) - padding AS low,
        max(x) + padding - low AS extent,
        extent * cbrt(count(x)) / nullif(2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)), 0) AS by_spread,
        if(padding > 0, 1, least(10000, ceil(greatest(log2(count(x)) + 1, by_spread))))::INTEGER AS bins
    FROM measure_values
    WHERE x IS NOT NULL
    GROUP BY measure
),
counts AS (
    SELECT measure, least(bins - 1, floor((x - low) / (extent / bins) + 1e-9))::INTEGER AS bin_no, count(*) AS n_rows
    FROM measure_values JOIN layouts USING (measure)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT
    measure,
    bin_no,
    low + extent / bins * bin_no AS bin_low,
    low + extent / bins * (bin_no + 1) AS bin_high,
    coalesce(n_rows, 0) AS n_rows,
    mean,
    median
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM layouts) LEFT JOIN counts USING (measure, bin_no)
