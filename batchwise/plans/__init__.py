"""Set-based plans over delivery batches: checks, replay lineage and the current facts."""
