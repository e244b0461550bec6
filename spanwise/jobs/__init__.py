"""End-to-end batch jobs that quarantine invalid rows and are safe to rerun if interrupted."""
