-- uses: cap_charges
SELECT * FROM cap_charges
