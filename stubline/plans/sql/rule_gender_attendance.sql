-- uses: crowded_names
SELECT * FROM crowded_names
