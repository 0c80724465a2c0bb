"""Entity resolution and record linkage."""
