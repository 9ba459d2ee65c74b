WITH tables(table_name, zone, fields) AS (
    VALUES ('raw_readings', 'raw',
            'record_id bigint,tipo string,valor double,timestamp_origen string,'
            || 'porcentaje double,processing_date date'),
           ('raw_games', 'raw',
            'record_id bigint,appid string,name string,release_date string,genres string,'
            || 'categories string,price double,recommendations bigint,developer string,'
            || 'publisher string,processing_timestamp timestamp,release_year string')
    UNION ALL
    SELECT unnest(['energy_daily', 'energy_monthly']), 'processed',
           'fecha string,tipo string,valor_total double,porcentaje_promedio double'
    UNION ALL
    SELECT unnest(['games_by_year', 'games_by_genre']), 'processed',
           unnest(['release_year', 'genre']) || ' string,total_games bigint,avg_price double,'
           || 'total_recommendations bigint,avg_recommendations double'
)
SELECT table_name, 'table' AS kind, table_name AS item, zone AS detail FROM tables
UNION
SELECT table_name, 'column', split_part(field, ' ', 1), split_part(field, ' ', 2)
FROM (SELECT table_name, unnest(string_split(fields, ',')) AS field FROM tables)
UNION
SELECT 'raw_readings', 'partition', processing_date::VARCHAR, 'processing_date' FROM raw_readings
UNION
SELECT 'energy_daily', 'partition', left(timestamp_origen, 10), 'fecha' FROM raw_readings
UNION
SELECT 'energy_monthly', 'partition', left(timestamp_origen, 7), 'fecha' FROM raw_readings
UNION
SELECT unnest(['raw_games', 'games_by_year']), 'partition', release_year, 'release_year'
FROM raw_games
UNION
SELECT 'games_by_genre', 'partition', unnest(string_split(genres, ';')), 'genre' FROM raw_games
