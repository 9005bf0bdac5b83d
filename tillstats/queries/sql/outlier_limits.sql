-- uses: outlier_flags
SELECT *, 100 * n_outliers / (SELECT count(*) FROM prepared_sales) AS pct_outliers
FROM (
    SELECT measure, q1, q3, lower_limit, upper_limit, count(*) FILTER (is_outlier) AS n_outliers
    FROM outlier_flags
    GROUP BY ALL
    UNION ALL
    SELECT 'any_column', NULL, NULL, NULL, NULL, count(DISTINCT row_no) FROM outlier_flags WHERE is_outlier
)
