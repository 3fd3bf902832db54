"""functions of the trajectory warehouse."""
