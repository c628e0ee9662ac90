"""NumPy routines that tasks apply to a batch of texts at a time."""
