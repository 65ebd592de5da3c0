"""Reports and what-if analyses over agent step traces."""
