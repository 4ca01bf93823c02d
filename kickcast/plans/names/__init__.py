"""Name matching between the odds and results sources."""
