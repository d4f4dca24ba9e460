-- uses: security_roles
SELECT * FROM gig WHERE role_id IN (FROM security_roles)
