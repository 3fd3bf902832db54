"""operators of the trajectory warehouse."""
