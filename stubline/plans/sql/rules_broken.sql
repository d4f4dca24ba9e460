-- uses: violations
SELECT rule_name, CAST(num_violations > 0 AS INT) AS flag FROM violations
