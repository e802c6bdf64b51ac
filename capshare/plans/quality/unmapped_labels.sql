-- uses: cap_charges
WITH used(source, label) AS (
    SELECT 'contract_position', position FROM contracts
    UNION ALL SELECT 'draft_position', position FROM draft_picks
    UNION ALL SELECT 'draft_team', team FROM draft_picks
    UNION ALL SELECT 'game_team', home_team FROM schedules
    UNION ALL SELECT 'game_team', away_team FROM schedules
    UNION ALL SELECT 'cap_team', team FROM cap_charges),
mapped(source, label) AS (
    SELECT 'contract_position', contracts_data_position
    FROM contracts_position_mapping WHERE position_mapping IS NOT NULL
    UNION ALL
    SELECT 'draft_position', draft_data_position FROM draft_position_mapping WHERE position_mapping IS NOT NULL
    UNION ALL SELECT 'draft_team', draft_team_abv FROM draft_team_mapping WHERE team_id IS NOT NULL
    UNION ALL SELECT 'game_team', wins_team_abv FROM team_mapping_wins WHERE team IS NOT NULL
    UNION ALL SELECT 'cap_team', cap_team FROM draft_team_mapping WHERE team_id IS NOT NULL)
SELECT source, label, count(*) AS occurrences
FROM used ANTI JOIN mapped USING (source, label)
WHERE label IS NOT NULL
GROUP BY source, label
