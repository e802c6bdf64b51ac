-- uses: missing_history_audit, contract_years
SELECT a.feed_row, a.otc_id, a.year_signed, greatest(a.last_year - a.year_signed + 1, 0)::INT AS term_years,
       count(DISTINCT y.year)::INT AS covered_years, covered_years < term_years AS needed
FROM (SELECT *, least(year_signed::BIGINT + CASE WHEN years >= 1 THEN years ELSE 1 END - 1, 2024) AS last_year
      FROM missing_history_audit) a
LEFT JOIN (SELECT * FROM contract_years WHERE cap_percent IS NOT NULL) y
       ON y.otc_id = a.otc_id AND y.year BETWEEN a.year_signed AND a.last_year
GROUP BY a.feed_row, a.otc_id, a.year_signed, a.last_year
