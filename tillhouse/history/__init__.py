"""Compare and merge full Bronze snapshots of the order lines."""
