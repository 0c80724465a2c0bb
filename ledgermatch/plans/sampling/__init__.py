"""Audit sampling and approximate aggregations that are cheaper than their exact counterparts."""
