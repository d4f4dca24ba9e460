-- uses: type_counts, type_vip_counts
SELECT c.incident_type_id, c.incident_type_name,
       coalesce(num_of_vvip_and_vip_ticket, 0) AS num_of_vvip_and_vip_ticket, num_of_incidents,
       dense_rank() OVER (ORDER BY num_of_incidents) AS incidents_dense_rank
FROM type_counts c FULL JOIN type_vip_counts USING (incident_type_id)
