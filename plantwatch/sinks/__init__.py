"""Writers at the edges: keyed tables, file exports and record publishing."""
