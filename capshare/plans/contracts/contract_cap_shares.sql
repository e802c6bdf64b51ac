-- uses: contract_years
WITH caps AS (
    SELECT year, sum(cap_number) / sum(cap_percent) AS salary_cap
    FROM (SELECT DISTINCT otc_id, year, team, cap_number, cap_percent FROM contract_years)
    WHERE cap_number > 0 AND cap_percent > 0 AND isfinite(cap_number) AND isfinite(cap_percent)
    GROUP BY year)
SELECT feed_row, otc_id, year_signed, salary_cap,
       CASE WHEN years >= 1 AND NOT isnan(value) THEN value / years / salary_cap END AS yearly_share,
       CASE WHEN NOT isnan(guaranteed) THEN guaranteed / salary_cap END AS guaranteed_share
FROM contracts LEFT JOIN caps ON year = year_signed
