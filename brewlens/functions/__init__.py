"""Column-level helpers: text cleaning, statistics, distributed ordering."""
