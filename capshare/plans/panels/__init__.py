"""Panel datasets combining cap and draft shares, and their export job."""
