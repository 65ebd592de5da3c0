"""Toxicity scoring using a support vector machine with a string subsequence kernel."""
