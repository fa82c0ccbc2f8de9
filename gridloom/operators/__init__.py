"""DataFrame transformations shared across jobs. None of them reads or writes a table."""
