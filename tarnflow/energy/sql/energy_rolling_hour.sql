SELECT tipo, reading_at, valor,
       count(*) OVER last_hour AS n_in_hour,
       avg(valor) OVER last_hour AS mean_in_hour,
       (valor - lag(valor) OVER series) / ((micros - lag(micros) OVER series) / 6e7)
           AS ramp_per_minute
FROM (${latest_readings})
WINDOW series AS (PARTITION BY tipo ORDER BY micros),
       last_hour AS (PARTITION BY tipo ORDER BY micros RANGE 3599999999 PRECEDING)
