"""Build one row of 101 features per applicant from applications and credit histories."""
