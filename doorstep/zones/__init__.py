"""Delivery zones derived from address coordinates, and diagnostics to evaluate them."""
