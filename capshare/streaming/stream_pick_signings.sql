SELECT p.season, p.pick, p.gsis_id, c.feed_row, c.otc_id, if(isnan(c.guaranteed), NULL, c.guaranteed) AS guaranteed
FROM (SELECT DISTINCT season, pick, gsis_id FROM draft_picks WHERE pick IS NOT NULL) p
JOIN contracts c ON c.gsis_id = p.gsis_id AND c.year_signed = p.season
