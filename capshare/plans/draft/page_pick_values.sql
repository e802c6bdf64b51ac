-- uses: html_table_cells
WITH numbers AS (
    SELECT page_id, row_no, split_part(header, '.', 1) AS kind,
           coalesce(TRY_CAST(split_part(header, '.', 2) AS INT), 0) AS pair_no, replace(cell, ',', '') AS digits
    FROM (FROM html_table_cells QUALIFY col_no = min(col_no) OVER (PARTITION BY page_id, row_no, header))
    WHERE regexp_full_match(header, '(Pick|Value)(\.[1-7])?')
      AND regexp_full_match(replace(cell, ',', ''), '[0-9]{1,9}(\.[0-9]+)?'))
SELECT page_id, row_no, pair_no, split_part(p.digits, '.', 1)::INT AS pick, v.digits::DOUBLE AS fs_val
FROM numbers p JOIN numbers v USING (page_id, row_no, pair_no)
WHERE p.kind = 'Pick' AND v.kind = 'Value'
