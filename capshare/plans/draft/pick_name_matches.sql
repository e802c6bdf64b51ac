WITH picks AS (
    SELECT DISTINCT season, pick, cap_team, pfr_player_name,
           nullif(lower(regexp_replace(pfr_player_name, '[^A-Za-z]', '', 'g')), '') AS letters
    FROM draft_picks d JOIN draft_team_mapping t ON t.draft_team_abv = d.team
    WHERE gsis_id IS NULL
      AND season IS NOT NULL AND pick IS NOT NULL AND cap_team IS NOT NULL AND pfr_player_name IS NOT NULL),
signed AS (
    SELECT otc_id, year_signed AS season,
           CASE WHEN team IN ('Redskins', 'Washington') THEN 'Commanders' ELSE team END AS cap_team,
           nullif(lower(regexp_replace(player, '[^A-Za-z]', '', 'g')), '') AS letters
    FROM contracts
    WHERE otc_id IS NOT NULL),
nearest AS (
    SELECT season, pick, cap_team, pfr_player_name, otc_id, levenshtein(p.letters, s.letters)::INT AS distance
    FROM picks p JOIN signed s USING (season, cap_team)
    WHERE levenshtein(p.letters, s.letters) <= 2
    QUALIFY row_number() OVER (PARTITION BY season, pick, cap_team, pfr_player_name ORDER BY distance, otc_id) = 1)
SELECT season, pick, cap_team, pfr_player_name, otc_id, distance
FROM picks LEFT JOIN nearest USING (season, pick, cap_team, pfr_player_name)
