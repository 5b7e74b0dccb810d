"""Read-only audits of the source feeds and the bronze, silver and gold layers."""
