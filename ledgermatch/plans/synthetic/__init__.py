"""Reproducible synthetic patients, claims and invoices at any scale."""
