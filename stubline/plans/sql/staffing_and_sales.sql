-- uses: gigs_and_tickets
SELECT * FROM gigs_and_tickets
