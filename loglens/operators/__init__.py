"""DataFrame-to-DataFrame jobs on clicks, logs, words, offsets, counters, cells and points."""
