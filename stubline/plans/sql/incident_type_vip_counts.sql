-- uses: type_vip_counts
SELECT * FROM type_vip_counts
