WITH latest AS (
    SELECT *
    FROM (SELECT *, ${instant_micros} AS micros FROM (${message_readings}))
    WHERE isfinite(valor)
    QUALIFY row_number() OVER (PARTITION BY tipo, micros
                               ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT substr(m.tipo, 6) AS zone, make_timestamptz(m.micros) AS reading_at,
       m.valor AS real_valor, f.valor AS forecast_valor, m.valor - f.valor AS deviation
FROM latest m JOIN latest f ON f.micros = m.micros AND f.tipo = 'Prevista:' || substr(m.tipo, 6)
WHERE starts_with(m.tipo, 'Real:')
