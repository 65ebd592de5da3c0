"""Quoting policy networks: inference, data-parallel policy updates, the training loop and the value model."""
