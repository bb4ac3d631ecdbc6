"""DataFrame transformations that build dimensions, facts, marts and reports."""
