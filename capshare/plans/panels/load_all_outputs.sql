-- uses: capital_by_position_year, capital_by_position_team_year, win_pct_season, missing_history_audit
SELECT 'capital_by_position_year' AS output, count(*) AS row_count,
       count(cap_pct_lg) AS measure_count, coalesce(sum(cap_pct_lg), 0) AS measure_sum
FROM capital_by_position_year
UNION ALL
SELECT 'capital_by_position_team_year', count(*), count(cap_pct_team), coalesce(sum(cap_pct_team), 0)
FROM capital_by_position_team_year
UNION ALL
SELECT 'win_pct_season', count(*), count(win_pct), coalesce(sum(win_pct), 0) FROM win_pct_season
UNION ALL
SELECT 'missing_history_audit', count(*), count(guaranteed), coalesce(sum(guaranteed), 0) FROM missing_history_audit
