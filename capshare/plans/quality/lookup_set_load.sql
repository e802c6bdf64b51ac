SELECT lookup, lookup_key, count(*) AS row_count, count(DISTINCT target) AS targets,
       CASE WHEN targets > 1 THEN 'ambiguous' WHEN row_count > 1 THEN 'repeated' WHEN targets = 0 THEN 'blank'
            ELSE 'ok' END AS status
FROM (SELECT 'contracts_position_mapping', contracts_data_position, position_mapping FROM contracts_position_mapping
      UNION ALL
      SELECT 'draft_position_mapping', draft_data_position, position_mapping FROM draft_position_mapping
      UNION ALL
      SELECT 'draft_team_mapping', draft_team_abv, team_id::VARCHAR FROM draft_team_mapping
      UNION ALL
      SELECT 'team_mapping_wins', wins_team_abv, team FROM team_mapping_wins) entries(lookup, lookup_key, target)
GROUP BY lookup, lookup_key
