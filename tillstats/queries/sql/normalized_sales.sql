-- The recorded sales with channel, local time, birth date and age worked out.
-- uses: recorded_sales
WITH readable AS (
    SELECT * REPLACE (
        CASE
            WHEN fecha LIKE '0000%' THEN NULL
            WHEN NOT regexp_full_match(fecha[:19], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN NULL
            WHEN length(fecha) = 19 THEN try_cast(fecha AS TIMESTAMP)
            WHEN regexp_full_match(fecha[20:], 'Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
                THEN timezone('America/Santiago', try_cast(fecha AS TIMESTAMPTZ))
        END AS fecha,
        upper(regexp_replace(canal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS canal,
        CASE
            WHEN regexp_full_match(fecha_nacimiento, '\d{4}-\d\d-\d\d') AND fecha_nacimiento NOT LIKE '0000%'
                THEN try_cast(fecha_nacimiento AS DATE)
        END AS fecha_nacimiento
    )
    FROM recorded_sales
),
aged AS (
    SELECT *, fecha::DATE AS sale_day, round((fecha::DATE - fecha_nacimiento) / 365.25::DOUBLE, 1) AS years
    FROM readable
)
SELECT *, if(years BETWEEN 0 AND 120, abs(years), NULL) AS edad
FROM aged
