-- uses: cap_ledger
SELECT year, team, count(DISTINCT otc_id) AS players, count(DISTINCT otc_id) FILTER (returned) AS returning_players,
       coalesce(sum(cap_pct_team), 0) AS player_cap, coalesce(sum(cap_pct_team) FILTER (returned), 0) AS returning_cap
FROM (SELECT *, EXISTS (SELECT 1
                        FROM cap_ledger e
                        WHERE e.otc_id = l.otc_id AND e.team = l.team AND e.year = l.year - 1) AS returned
      FROM cap_ledger l
      WHERE otc_id IS NOT NULL AND team IS NOT NULL AND year > 2013)
GROUP BY year, team
