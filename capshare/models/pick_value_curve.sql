-- uses: pick_cap_return, pick_value_chart
WITH means AS (
    SELECT pick, count(*) AS players, avg(cap_return) AS mean_return FROM pick_cap_return GROUP BY pick),
-- The best falling curve at a pick is the least, over all runs' starts, of the greatest mean of a run through it.
runs AS (
    SELECT a.pick AS start, b.pick,
           sum(b.players * b.mean_return) OVER so_far / sum(b.players) OVER so_far AS mean
    FROM means a JOIN means b ON a.pick <= b.pick
    WINDOW so_far AS (PARTITION BY a.pick ORDER BY b.pick)),
curve AS (
    SELECT pick, min(best) AS fitted_return
    FROM (SELECT pick, max(mean) OVER (PARTITION BY start ORDER BY pick DESC) AS best FROM runs)
    GROUP BY pick)
SELECT pick, players, mean_return, fitted_return,
       coalesce((SELECT max(fs_val) FROM pick_value_chart c WHERE c.pick = means.pick), 190) AS chart_value
FROM means JOIN curve USING (pick)
