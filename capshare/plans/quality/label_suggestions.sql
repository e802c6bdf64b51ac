-- uses: unmapped_labels
WITH mapped(source, label, target) AS (
    SELECT 'contract_position', contracts_data_position, position_mapping FROM contracts_position_mapping
    UNION ALL SELECT 'draft_position', draft_data_position, position_mapping FROM draft_position_mapping
    UNION ALL SELECT 'draft_team', draft_team_abv, team_id::VARCHAR FROM draft_team_mapping
    UNION ALL SELECT 'game_team', wins_team_abv, team FROM team_mapping_wins
    UNION ALL SELECT 'cap_team', cap_team, team_id::VARCHAR FROM draft_team_mapping)
SELECT u.source, u.label, u.occurrences, min(m.label) AS suggestion, target,
       count(*) OVER (PARTITION BY u.source, u.label) > 1 AS ambiguous
FROM unmapped_labels u
JOIN mapped m ON m.source = u.source AND target IS NOT NULL
             AND lower(regexp_replace(m.label, '[\s\v]', '', 'g')) = lower(regexp_replace(u.label, '[\s\v]', '', 'g'))
GROUP BY u.source, u.label, u.occurrences, target
