"""DataFrame-to-DataFrame steps: cleaning, lookup joins, statistics, rankings, reports, checks."""
