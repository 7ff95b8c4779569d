"""File system and shared scratch storage utilities used by operators and sources."""
