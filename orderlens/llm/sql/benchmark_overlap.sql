WITH split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (
  SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
  SELECT is_item, id, n_words, place,
    list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
  FROM words),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)),
hits AS (
  SELECT runs.id, item_id, unnest(range(place, place + length)) AS place
  FROM runs, (SELECT DISTINCT len(run) AS length FROM windows), windows
  WHERE NOT is_item AND runs.run[1:length] = windows.run AND len(windows.run) = length),
found AS (
  SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
