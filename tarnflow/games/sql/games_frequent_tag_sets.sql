-- A game's frequent sets grow by one later tag at a time.
WITH RECURSIVE games AS (${current_games}),
tagged AS (
    SELECT appid, 'g:' || unnest(genre_set) AS tag FROM games
    UNION ALL
    SELECT appid, 'c:' || unnest(category_set) FROM games
), held AS (
    SELECT appid, '' AS tags, '' AS last_tag, 0 AS n_tags FROM games
    UNION ALL
    SELECT appid, if(n_tags = 0, tag, tags || ';' || tag), tag, n_tags + 1
    FROM held JOIN tagged USING (appid)
    WHERE tag > last_tag
    QUALIFY count(*) OVER (PARTITION BY tags, tag) * 50 >= (SELECT count(*) FROM games)
)
SELECT tags, n_tags, count(*) AS n_games, count(*) / (SELECT count(*) FROM games) AS support
FROM held
WHERE n_tags > 0
GROUP BY tags, n_tags
