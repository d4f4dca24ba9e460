-- uses: appearances
SELECT * FROM appearances
