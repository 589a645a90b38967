"""Alert rules over account transactions, for live streams and batch processing of the archive."""
