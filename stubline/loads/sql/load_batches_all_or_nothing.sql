-- uses: judged_performances
SELECT batch_id, count(*) AS num_requests, count(reason) AS num_failed,
       min(request_id) FILTER (reason IS NOT NULL) AS first_failed_request_id,
       num_failed = 0 AS committed, if(num_failed = 0, num_requests, 0) AS rows_written
FROM judged_performances GROUP BY batch_id
