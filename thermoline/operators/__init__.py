"""DataFrame operators: parsing, routing, words, running aggregates, event time, last values."""
