"""Named jobs: each chains operators from the raw tables to one result."""
