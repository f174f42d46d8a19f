-- uses: relation_keys
SELECT relation, count(DISTINCT key) FILTER (side = 'left') AS left_keys,
       count(DISTINCT key) FILTER (side = 'right') AS right_keys,
       left_keys + right_keys - count(DISTINCT key) AS shared_keys,
       round(10000 * shared_keys / nullif(left_keys, 0)) / 100 AS coverage_pct
FROM relation_keys GROUP BY relation
