"""DataFrame -> DataFrame transforms: quality rules, window metrics, exploration and reports."""
