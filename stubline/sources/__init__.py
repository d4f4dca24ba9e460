"""Reading and writing the ticketing tables."""
