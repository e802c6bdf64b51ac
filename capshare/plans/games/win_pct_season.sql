-- uses: team_season_record
SELECT season AS year,
       (wins + (home_ties + away_ties) / 2) / nullif(wins + losses + home_ties + away_ties, 0) AS win_pct,
       m.team
FROM team_season_record r LEFT JOIN team_mapping_wins m ON m.wins_team_abv = r.team
