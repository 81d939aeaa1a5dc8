"""Statistical models for validating, imputing and analyzing observations."""
