WITH readings AS (${latest_readings})
SELECT m.zone, m.reading_at, m.valor,
       if(m.micros - s.micros <= 3600000000, s.reading_at, NULL) AS scheduled_at,
       if(scheduled_at IS NULL, NULL, s.valor) AS scheduled,
       m.valor - scheduled AS deviation
FROM (FROM readings WHERE kind = 'Real') m
ASOF LEFT JOIN (FROM readings WHERE kind = 'Programada') s
    ON m.zone = s.zone AND m.micros >= s.micros
