"""Generic operators on keyed histories. They take column names and have no prison domain logic."""
