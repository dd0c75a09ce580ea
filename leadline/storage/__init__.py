"""Storage for tables and published reports, updated only through atomic commits."""
