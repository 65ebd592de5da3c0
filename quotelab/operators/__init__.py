"""DataFrame transformations. Jobs are responsible for reading inputs and writing outputs."""
