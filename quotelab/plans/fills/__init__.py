"""Fill models, their calibration, and their evaluation against order outcomes."""
