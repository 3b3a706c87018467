"""Jobs that keep a warehouse up to date: loads, refreshes, backfills and cleanups."""
