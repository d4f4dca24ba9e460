WITH RECURSIVE named AS (
    SELECT cust_id, cust_dob,
           lower(rtrim(cust_fname, ' ')) AS given, lower(rtrim(cust_lname, ' ')) AS surname
    FROM patron WHERE given <> '' AND surname <> '' AND cust_dob <> DATE '1900-01-01'
), links AS (
    SELECT x.cust_id AS a, y.cust_id AS b FROM named x JOIN named y USING (cust_dob, given)
    WHERE len(list_filter(range(1, greatest(length(x.surname), length(y.surname)) + 1), lambda i:
        left(x.surname, i - 1) = left(y.surname, i - 1)
        AND (substr(x.surname, i + 1) IN (substr(y.surname, i), substr(y.surname, i + 1))
             OR substr(x.surname, i) = substr(y.surname, i + 1)))) > 0
), reached AS (
    SELECT cust_id AS node, cust_id AS root FROM named
    WHERE cust_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, root FROM reached JOIN links ON a = node
)
SELECT node AS cust_id, min(root) AS master_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reached GROUP BY node
QUALIFY group_size > 1
