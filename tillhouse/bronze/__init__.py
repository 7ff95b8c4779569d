"""Bronze layer: raw, dated snapshots of the source tables."""
