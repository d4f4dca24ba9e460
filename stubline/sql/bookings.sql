SELECT DISTINCT performer_id, event_id, begin_date, end_date
FROM performance JOIN performer USING (performer_id) JOIN live_event USING (event_id)
