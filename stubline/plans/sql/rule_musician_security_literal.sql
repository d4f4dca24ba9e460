-- uses: thinly_staffed
SELECT * FROM thinly_staffed
