"""Jobs that incrementally update tables from the live slot feed."""
