"""DataFrame-to-DataFrame operators: harmonizing, deduplicating, reshaping, estimating."""
