"""Business reports, implemented as functions that transform silver DataFrames into a result DataFrame."""
