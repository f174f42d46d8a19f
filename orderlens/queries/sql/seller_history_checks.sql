WITH versions AS (
    SELECT seller_id, is_current, effective_start_date AS since, ifnull(effective_end_date, 'infinity') AS until,
           (since < until) IS NOT TRUE AS is_bad
    FROM seller_history
), borders AS (
    SELECT DISTINCT seller_id, unnest([since, until]) AS day FROM versions WHERE NOT is_bad
), covers AS (
    SELECT *, (SELECT least(count(*), 2) FROM versions v
               WHERE v.seller_id = borders.seller_id AND since <= day AND day < until) AS cover
    FROM borders
), runs AS (
    SELECT seller_id, cover, min(day) AS from_date, to_date
    FROM (SELECT *, (SELECT min(day) FROM covers later
                     WHERE later.seller_id = c.seller_id AND later.day > c.day AND later.cover <> c.cover) AS to_date
          FROM covers c)
    WHERE cover <> 1 AND to_date NOTNULL GROUP BY ALL
)
SELECT seller_id, if(cover = 0, 'gap', 'overlap') AS issue, from_date, nullif(to_date, 'infinity') AS to_date,
       NULL::BIGINT AS version_cnt
FROM runs
UNION ALL
SELECT seller_id, 'current_count', NULL, NULL, count(*) FILTER (is_current) AS n FROM versions GROUP BY 1 HAVING n <> 1
UNION ALL
SELECT seller_id, 'bad_range', NULL, NULL, count(*) FROM versions WHERE is_bad GROUP BY 1
