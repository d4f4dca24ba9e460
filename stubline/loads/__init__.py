"""Jobs that write to the ticketing tables: imports, request loads, validation and merges."""
