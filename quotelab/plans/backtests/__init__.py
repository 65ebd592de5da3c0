"""Back-tests and evaluations of agents on historical market data."""
