"""Where data comes from and goes to: stored tables, the warehouse and landing files."""
