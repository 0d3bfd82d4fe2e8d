"""I/O for input tables, landing files, the weather provider and the warehouse."""
