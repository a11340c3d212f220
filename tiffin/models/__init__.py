"""Models trained on historical orders: zones, travel and cooking times, demand and customer preferences."""
