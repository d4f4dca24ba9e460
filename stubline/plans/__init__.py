"""Reports, derived columns, rules and audits over the ticketing tables."""
