"""Constraint validation jobs for the staging tables."""
