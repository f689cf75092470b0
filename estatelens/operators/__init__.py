"""DataFrame-to-DataFrame operators: extraction, validation, tracking, reports, run analytics."""
