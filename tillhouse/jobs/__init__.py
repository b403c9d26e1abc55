"""Jobs that write to the warehouse. Each is idempotent: a rerun neither loses nor duplicates data."""
