"""Data quality checks, quarantine rules and source data audits."""
