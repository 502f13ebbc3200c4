"""Writers for output logs and keyed document tables."""
