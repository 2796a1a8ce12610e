"""DataFrame-to-DataFrame operators: feed checks, fact statistics, trends, storage health."""
