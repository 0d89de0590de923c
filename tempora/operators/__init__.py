"""DataFrame operators: as-of join, versions, snapshots, last-write reductions, bucketing, salting."""
