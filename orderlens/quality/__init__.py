"""Data quality checks, the quality gate and remediation for orders."""
