-- uses: performer_sales
SELECT * FROM performer_sales
