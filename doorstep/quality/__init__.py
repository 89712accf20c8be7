"""Data quality tests, assertions and reconciliations. They report failures and never drop rows."""
