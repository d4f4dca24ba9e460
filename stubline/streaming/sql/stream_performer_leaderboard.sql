-- uses: performer_sales
SELECT *, rank() OVER (ORDER BY num_of_ticket DESC) AS performer_ticket_rank
FROM performer_sales
QUALIFY performer_ticket_rank <= 100
