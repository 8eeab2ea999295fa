"""DataFrame-to-DataFrame operators: profiles, statistics, time series and keyed merges."""
