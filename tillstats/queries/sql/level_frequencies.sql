-- uses: amounts_by_dimension
SELECT
    dimension,
    group_value,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share,
    row_number() OVER (
        PARTITION BY dimension
        ORDER BY count(*) DESC, if(dimension IN ('local_id', 'genero'), group_value::BIGINT, 0), group_value
    ) AS frequency_rank
FROM amounts_by_dimension
WHERE dimension IN ('canal', 'local_id', 'genero', 'sku')
GROUP BY dimension, group_value
