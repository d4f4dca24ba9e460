-- uses: type_counts
SELECT * FROM type_counts
