"""Table schemas, readers, typed loading and the courier feed parser."""
