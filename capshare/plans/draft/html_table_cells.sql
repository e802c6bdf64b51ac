WITH first_tables AS (
    SELECT page_id, regexp_extract_all(regexp_extract(html, '(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>', 1),
                                       '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1) AS markup
    FROM chart_pages),
table_rows AS (
    SELECT page_id, generate_subscripts(markup, 1) - 2 AS row_no,
           regexp_extract_all(unnest(markup), '(?is)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]\s*>', 1) AS cells
    FROM first_tables),
untagged AS (
    SELECT page_id, row_no, generate_subscripts(cells, 1) - 1 AS col_no,
           regexp_replace(unnest(cells), '<[^>]*>', '', 'g') AS content
    FROM table_rows),
texts AS (
    SELECT page_id, row_no, col_no,
           nullif(trim(regexp_replace(
               replace(replace(replace(replace(replace(content,
                   '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'),
               '[ \t\n\r\f\v]+', ' ', 'g'), ' '), '') AS cell
    FROM untagged),
headers AS (
    SELECT page_id, col_no, row_number() OVER (PARTITION BY page_id, cell ORDER BY col_no) - 1 AS repeats,
           CASE WHEN repeats = 0 THEN cell ELSE cell || '.' || repeats END AS header
    FROM texts
    WHERE row_no = -1)
SELECT page_id, row_no::INT AS row_no, col_no::INT AS col_no, header, cell
FROM texts LEFT JOIN headers USING (page_id, col_no)
WHERE row_no >= 0
