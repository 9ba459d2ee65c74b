WITH RECURSIVE games AS (
    SELECT appid, nullif(developer, '') AS a, nullif(publisher, '') AS b FROM (${current_games})
), credits AS (
    FROM (SELECT appid, unnest([a, b]) AS studio FROM games) WHERE studio IS NOT NULL
), links AS (
    SELECT a, b FROM games UNION SELECT b, a FROM games
), reached AS (
    SELECT studio AS origin, studio FROM credits
    WHERE NOT EXISTS (FROM links WHERE a = studio AND b < studio)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = studio WHERE b > origin
), members AS (
    SELECT studio, min(origin) AS group_name FROM reached GROUP BY studio
)
SELECT *
FROM members
JOIN (
    SELECT group_name, count(DISTINCT studio) AS group_studios, count(DISTINCT appid) AS group_games
    FROM members JOIN credits USING (studio)
    GROUP BY group_name
) USING (group_name)
