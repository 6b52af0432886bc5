"""Reading, checking and publishing stored tables."""
