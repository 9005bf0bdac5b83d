-- uses: amounts_by_dimension
WITH fenced AS (
    SELECT
        *,
        quantile_cont(x, 0.25) OVER level AS q1,
        quantile_cont(x, 0.75) OVER level AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM amounts_by_dimension
    WHERE dimension IN ('canal', 'local_id', 'age_group')
    WINDOW level AS (PARTITION BY dimension, group_value)
)
SELECT
    dimension,
    group_value,
    count(*) AS n,
    least(q1, min(x) FILTER (inside)) AS whisker_low,
    q1,
    median(x) AS median,
    q3,
    greatest(q3, max(x) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_hidden
FROM fenced
GROUP BY dimension, group_value, q1, q3
