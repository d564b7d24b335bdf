"""Column expressions: text repair, splitting, trims, strict integers and times, buckets."""
