"""Variance analysis by insurer, provider, patient, month and size."""
