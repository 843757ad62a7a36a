"""DataFrame-to-DataFrame operators: validation, change detection, history, marts,
profiles and quality checks."""
