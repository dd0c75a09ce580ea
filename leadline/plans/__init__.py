"""End-to-end refreshes, from the source tables to published reports."""
