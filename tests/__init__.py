"""Tests for the ledgermatch library."""
