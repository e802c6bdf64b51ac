-- uses: draft_capital
SELECT year, position, coalesce(sum(draft_pct_lg), 0) AS draft_pct_lg
FROM draft_capital
WHERE position IS NOT NULL
GROUP BY year, position
