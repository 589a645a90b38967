"""Jobs that score applicants with the production models and explain the scores."""
