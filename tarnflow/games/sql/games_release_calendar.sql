WITH dated AS (
    SELECT *, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)' AS months,
           CASE WHEN regexp_full_match(release_date, months || ' \d\d?, \d{4}')
                THEN try_strptime(release_date, '%b %d, %Y')
                WHEN regexp_full_match(release_date, '\d\d? ' || months || ', \d{4}')
                THEN try_strptime(release_date, '%d %b, %Y')
                WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
                THEN try_strptime(release_date, '%Y-%m-%d') END AS released
    FROM (${current_games})
)
SELECT coalesce(strftime(released, '%Y-%m'), 'unknown') AS release_month, count(*) AS n_games,
       count(*) FILTER (price = 0) AS n_free,
       count(*) FILTER (strftime(released, '%Y') <> release_year) AS n_year_mismatch
FROM dated
GROUP BY ALL
