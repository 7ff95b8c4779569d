"""Silver: cleaned rows, validated by declarative rules and split into accepted and quarantined."""
