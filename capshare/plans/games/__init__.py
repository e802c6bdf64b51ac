"""Game results and standings."""
