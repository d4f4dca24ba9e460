WITH known AS (
    SELECT *, lower(rtrim(performer_name, ' ')) AS spelt FROM performer
), unmatched AS (
    SELECT DISTINCT request_id, lower(rtrim(performer_name, ' ')) AS sent FROM load_request r
    WHERE request_kind = 'performance' AND performer_name IS NOT NULL
      AND NOT EXISTS (FROM known WHERE spelt = lower(rtrim(r.performer_name, ' ')))
), near AS (
    SELECT sent, performer_id, performer_name
    FROM (SELECT DISTINCT sent FROM unmatched)
    JOIN known ON abs(length(sent) - length(spelt)) <= 1
    WHERE len(list_filter(range(1, greatest(length(sent), length(spelt)) + 1), lambda i:
        left(sent, i - 1) = left(spelt, i - 1)
        AND (substr(sent, i + 1) IN (substr(spelt, i), substr(spelt, i + 1))
             OR substr(sent, i) = substr(spelt, i + 1)))) > 0
)
SELECT request_id, count(performer_id) AS num_candidates, min(performer_id) AS performer_id,
       arg_min(performer_name, performer_id) AS suggested_name
FROM unmatched LEFT JOIN near USING (sent)
GROUP BY request_id
