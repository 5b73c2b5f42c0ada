"""Models trained on the archive: load, next price moves, trading hours, faults and regimes."""
