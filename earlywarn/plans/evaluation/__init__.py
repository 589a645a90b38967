"""Jobs that evaluate how well features and models predict default."""
