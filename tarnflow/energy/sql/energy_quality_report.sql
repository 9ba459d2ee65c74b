WITH records AS (
    SELECT *, ${instant_micros} AS micros
    FROM (SELECT *, count(*) AS copies FROM raw_readings GROUP BY ALL)
)
SELECT tipo, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       count(*) FILTER (valor IS NULL OR NOT isfinite(valor)) AS n_no_value,
       count(*) FILTER (isfinite(valor) AND valor <= 0) AS n_not_positive,
       count(*) FILTER (porcentaje IS NULL OR porcentaje NOT BETWEEN 0 AND 1) AS n_bad_share,
       count(*) FILTER (micros IS NULL) AS n_bad_time,
       count(*) FILTER (micros % 300000000 <> 0) AS n_off_grid,
       count(micros) - count(DISTINCT micros) AS n_resent
FROM records
GROUP BY tipo
