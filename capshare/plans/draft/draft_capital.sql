-- uses: pick_value_chart
SELECT *,
       sum(fs_val) OVER (PARTITION BY year) AS total_league_draft_value,
       CASE WHEN team_id IS NOT NULL THEN sum(fs_val) OVER (PARTITION BY year, team_id) END AS total_team_draft_value,
       fs_val / nullif(total_league_draft_value, 0) AS draft_pct_lg,
       fs_val / nullif(total_team_draft_value, 0) AS draft_pct_team
FROM (SELECT d.season AS year, d.round, d.pick, d.team, d.gsis_id, d.pfr_player_name, t.team_id, t.cap_team,
             p.position_mapping AS position, coalesce(c.fs_val, 190) AS fs_val
      FROM draft_picks d
      LEFT JOIN pick_value_chart c ON d.pick = c.pick
      LEFT JOIN draft_team_mapping t ON d.team IS NOT DISTINCT FROM t.draft_team_abv
      LEFT JOIN draft_position_mapping p ON d.position IS NOT DISTINCT FROM p.draft_data_position
      WHERE d.season BETWEEN 2013 AND 2024)
