-- uses: relation_keys
SELECT relation, count(*) AS left_rows, sum(n)::BIGINT AS joined_rows, count(*) FILTER (n = 0) AS lost_rows,
       joined_rows - left_rows + lost_rows AS extra_rows, max(n) AS max_matches
FROM (SELECT relation,
             (SELECT count(*) FROM relation_keys r
              WHERE r.side = 'right' AND r.relation = l.relation AND r.key = l.key) AS n
      FROM relation_keys l WHERE side = 'left')
GROUP BY relation
