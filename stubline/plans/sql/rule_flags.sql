-- uses: violations
SELECT *, CAST(num_violations > 0 AS INT) AS flag FROM violations
