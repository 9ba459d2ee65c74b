WITH cells AS (
    SELECT release_year, column_name, cell,
           count(*) OVER (PARTITION BY release_year, column_name, cell) AS n
    FROM raw_games
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name
        IN (appid, name, release_date, genres, categories, developer, publisher)
    )
)
SELECT release_year, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
       coalesce(max(n) FILTER (cell <> ''), 0) AS top_count
FROM cells
GROUP BY ALL
