-- uses: cap_ledger
SELECT p.season, p.pick, p.gsis_id,
       coalesce(sum(l.cap_pct_team), 0) AS cap_return, count(DISTINCT l.year)::INT AS paid_years
FROM (SELECT DISTINCT season, pick, gsis_id
      FROM draft_picks
      WHERE season BETWEEN 2013 AND 2021 AND pick IS NOT NULL AND gsis_id IS NOT NULL) p
LEFT JOIN (SELECT DISTINCT gsis_id, otc_id FROM contracts) c ON c.gsis_id = p.gsis_id
LEFT JOIN (SELECT * FROM cap_ledger WHERE cap_pct_team IS NOT NULL) l
       ON l.otc_id = c.otc_id AND l.year BETWEEN p.season AND p.season + 3
GROUP BY p.season, p.pick, p.gsis_id
