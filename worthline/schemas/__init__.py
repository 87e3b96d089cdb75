"""Table definitions for the bronze, silver and gold layers."""
