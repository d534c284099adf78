"""Row-level column expressions for cleaning, parsing and arithmetic."""
