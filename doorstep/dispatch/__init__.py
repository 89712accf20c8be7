"""Rule-based dispatch planning: driver assignment and delivery risk scoring."""
