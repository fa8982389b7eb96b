"""Jobs and query plans over the retail tables."""
