"""plans of the trajectory warehouse."""
