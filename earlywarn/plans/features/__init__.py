"""Jobs that build and inspect features."""
