"""streaming of the trajectory warehouse."""
