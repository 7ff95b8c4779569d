"""Gold layer: the five business tables, built from accepted Silver rows."""
