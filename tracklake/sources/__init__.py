"""sources of the trajectory warehouse."""
