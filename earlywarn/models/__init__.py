"""Training, evaluating, explaining and serving the two boosted-tree experts."""
