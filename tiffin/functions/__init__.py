"""Column expressions for timestamps, numbers, JSON, geometry and markup."""
