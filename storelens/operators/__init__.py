"""DataFrame-to-DataFrame building blocks: version choice, typing, reports,
events and merges. None of them collects data to the driver."""
