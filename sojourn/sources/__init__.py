"""Reading the extracts and writing tables, reports and checkpoints."""
