"""Reading the dumps and side tables, splitting months, and writing tables."""
