"""fullyear."""
