"""Readers and writers for input tables, manually maintained files, exports and saved run state."""
