"""Jobs that load source files and late-arriving corrections into tables."""
