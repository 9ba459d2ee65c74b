SELECT 'energy_daily' AS job, count(*) AS rows_read, count(*) AS rows_grouped,
       (SELECT count(*) FROM (${energy_daily})) AS rows_written
FROM raw_readings
UNION ALL
SELECT 'energy_monthly', count(*), count(*), (SELECT count(*) FROM (${energy_monthly}))
FROM raw_readings
UNION ALL
SELECT 'games_by_year', count(*), count(*), count(DISTINCT release_year)
FROM raw_games
UNION ALL
SELECT 'games_by_genre', count(*), coalesce(sum(len(string_split(genres, ';'))), 0)::BIGINT,
       (SELECT count(*) FROM (${games_by_genre}))
FROM raw_games
