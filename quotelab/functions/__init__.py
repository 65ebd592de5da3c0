"""Column expressions for data cleaning, time binning, random sampling, fill models, strategies and rewards."""
