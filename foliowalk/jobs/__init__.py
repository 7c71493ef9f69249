"""End-to-end batch jobs. Each writes its results and reports to the given paths and never overwrites existing data."""
