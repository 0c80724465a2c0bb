"""Claim-to-invoice reconciliation and its variants."""
