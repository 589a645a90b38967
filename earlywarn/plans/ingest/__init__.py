"""Jobs that load, audit and merge the lender's input data."""
