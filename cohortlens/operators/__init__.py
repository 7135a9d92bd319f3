"""DataFrame-in, DataFrame-out operators over labelled tables and score tables."""
