-- uses: contract_years
SELECT p.otc_id, p.year, c.feed_row, c.year_signed,
       p.year - c.year_signed + 1 AS contract_year,
       p.year - c.year_signed + 1 > c.years AS expired
FROM (SELECT DISTINCT otc_id, year FROM contract_years WHERE otc_id IS NOT NULL AND year BETWEEN 2013 AND 2024) p
LEFT JOIN contracts c ON c.otc_id = p.otc_id AND c.year_signed BETWEEN 1 AND p.year
QUALIFY row_number() OVER (PARTITION BY p.otc_id, p.year ORDER BY c.year_signed DESC, c.feed_row DESC) = 1
