"""A distributed nearest-neighbour join, and the outlier scores and imputation that build on it."""
