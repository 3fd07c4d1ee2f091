"""DataFrame-to-DataFrame operators, independent of storage layout and jobs."""
