SELECT date_trunc('week', kickoff)::DATE AS week_start, count(*) AS reports,
       count(*) FILTER (result > 0) AS home_wins, count(*) FILTER (result < 0) AS away_wins,
       count(*) FILTER (result = 0) AS ties, avg(result) AS mean_margin,
       count(*) FILTER (loaded_at > kickoff + INTERVAL 24 HOUR) AS late_reports
FROM (SELECT DISTINCT * FROM schedules WHERE kickoff IS NOT NULL AND result IS NOT NULL)
GROUP BY week_start
