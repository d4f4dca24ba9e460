-- uses: performer_sales
SELECT row_number() OVER (ORDER BY num_of_ticket DESC, performer_id) AS line_no, *,
       rank() OVER (ORDER BY num_of_ticket DESC) AS performer_ticket_rank
FROM performer_sales
