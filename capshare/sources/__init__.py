"""Feed and lookup readers, output writers, and shared scratch storage."""
