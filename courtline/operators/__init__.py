"""DataFrame-in, DataFrame-out operators over cleaned box scores."""
