-- uses: franchise_standings, franchise_panel, cap_ledger
SELECT year, team, games, win_pct,
       coalesce(max(cap_pct_team) FILTER (position = 'DB'), 0) AS cap_db,
       coalesce(max(cap_pct_team) FILTER (position = 'DL'), 0) AS cap_dl,
       coalesce(max(cap_pct_team) FILTER (position = 'K'), 0) AS cap_k,
       coalesce(max(cap_pct_team) FILTER (position = 'LB'), 0) AS cap_lb,
       coalesce(max(cap_pct_team) FILTER (position = 'LS'), 0) AS cap_ls,
       coalesce(max(cap_pct_team) FILTER (position = 'OL'), 0) AS cap_ol,
       coalesce(max(cap_pct_team) FILTER (position = 'P'), 0) AS cap_p,
       coalesce(max(cap_pct_team) FILTER (position = 'QB'), 0) AS cap_qb,
       coalesce(max(cap_pct_team) FILTER (position = 'RB'), 0) AS cap_rb,
       coalesce(max(cap_pct_team) FILTER (position = 'TE'), 0) AS cap_te,
       coalesce(max(cap_pct_team) FILTER (position = 'WR'), 0) AS cap_wr,
       coalesce(max(cap_pct_team) FILTER (position = 'VDU'), 0) AS cap_vdu,
       coalesce(max(draft_pct_team) FILTER (position = 'DB'), 0) AS draft_db,
       coalesce(max(draft_pct_team) FILTER (position = 'DL'), 0) AS draft_dl,
       coalesce(max(draft_pct_team) FILTER (position = 'K'), 0) AS draft_k,
       coalesce(max(draft_pct_team) FILTER (position = 'LB'), 0) AS draft_lb,
       coalesce(max(draft_pct_team) FILTER (position = 'LS'), 0) AS draft_ls,
       coalesce(max(draft_pct_team) FILTER (position = 'OL'), 0) AS draft_ol,
       coalesce(max(draft_pct_team) FILTER (position = 'P'), 0) AS draft_p,
       coalesce(max(draft_pct_team) FILTER (position = 'QB'), 0) AS draft_qb,
       coalesce(max(draft_pct_team) FILTER (position = 'RB'), 0) AS draft_rb,
       coalesce(max(draft_pct_team) FILTER (position = 'TE'), 0) AS draft_te,
       coalesce(max(draft_pct_team) FILTER (position = 'WR'), 0) AS draft_wr
FROM franchise_standings
JOIN (SELECT DISTINCT year, team FROM cap_ledger) USING (year, team)
JOIN franchise_panel USING (year, team)
GROUP BY year, team, games, win_pct
