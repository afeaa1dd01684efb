"""Data quality diagnostics, change detection and remediation."""
