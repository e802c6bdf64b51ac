-- uses: franchise_standings
SELECT * FROM franchise_standings
