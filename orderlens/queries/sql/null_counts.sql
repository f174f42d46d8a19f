-- uses: source_cells
SELECT table_name, column_name, count(*) AS row_cnt, count(*) - count(value) AS null_cnt FROM source_cells GROUP BY ALL
