"""Reporting outputs: statistics, the HTML report, worklists and insurer statements."""
