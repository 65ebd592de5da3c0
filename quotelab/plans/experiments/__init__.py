"""Results, settings and logs of training experiments."""
