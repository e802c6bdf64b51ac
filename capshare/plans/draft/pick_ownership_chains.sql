WITH RECURSIVE
franchises AS (SELECT draft_team_abv, min(team_id) AS id FROM draft_team_mapping GROUP BY draft_team_abv),
moves AS (
    SELECT *, row_number() OVER (ORDER BY season, pick, traded_at, trade_id, receiver, giver) AS n
    FROM (SELECT DISTINCT season, pick, traded_at, trade_id, g.id AS giver, r.id AS receiver
          FROM pick_trades
          JOIN franchises g ON g.draft_team_abv = giving_team
          JOIN franchises r ON r.draft_team_abv = receiving_team
          WHERE season IS NOT NULL AND pick IS NOT NULL AND traded_at IS NOT NULL AND g.id <> r.id)),
successors AS (
    SELECT a.n, min(b.n) AS successor
    FROM moves a
    JOIN moves b ON b.season = a.season AND b.pick = a.pick AND b.giver = a.receiver
    WHERE (b.traded_at, b.trade_id) > (a.traded_at, a.trade_id)
    GROUP BY a.n),
walks(origin, reached, steps) AS (
    SELECT n, n, 1::BIGINT FROM moves WHERE n NOT IN (SELECT successor FROM successors)
    UNION ALL
    SELECT origin, successor, steps + 1 FROM walks JOIN successors ON n = reached)
SELECT a.season, a.pick, a.trade_id, a.giver AS first_owner, z.receiver AS last_owner, steps AS moves,
       EXISTS (SELECT 1 FROM draft_picks p JOIN franchises ON draft_team_abv = p.team
               WHERE p.season = a.season AND p.pick = a.pick AND id = z.receiver) AS confirmed
FROM walks JOIN moves a ON a.n = origin JOIN moves z ON z.n = reached
WHERE reached NOT IN (SELECT n FROM successors)
