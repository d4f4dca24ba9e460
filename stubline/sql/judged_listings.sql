-- uses: listing_requests
SELECT *, CASE
    WHEN (begin_date IS NOT NULL AND first_day IS NULL)
      OR (end_date IS NOT NULL AND last_day IS NULL) THEN 'bad_date'
    WHEN len(seller_ids) = 0 THEN 'missing_seller'
    WHEN len(seller_ids) > 1 THEN 'ambiguous_seller'
    WHEN len(event_ids) = 0 THEN 'missing_event'
    WHEN len(event_ids) > 1 THEN 'ambiguous_event'
    END AS reason
FROM listing_requests
