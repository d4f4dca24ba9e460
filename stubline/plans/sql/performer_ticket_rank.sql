-- uses: appearances, performer_sales
SELECT appearances.*, num_of_ticket,
       rank() OVER (ORDER BY num_of_ticket DESC) AS performer_ticket_rank
FROM appearances JOIN performer_sales USING (performer_id)
