"""Jobs and reports assembled from the column functions and operators."""
