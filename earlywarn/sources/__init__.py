"""Readers for the lender's input data and writers for the library's tables."""
