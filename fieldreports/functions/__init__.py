"""Scalar column expressions used across the reports (all JVM-side)."""
