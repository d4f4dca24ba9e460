-- uses: appearances, performer_sales
SELECT appearances.*, num_of_ticket, num_of_ticket / num_of_event AS tickets_per_event
FROM appearances JOIN performer_sales USING (performer_id)
