"""Jobs that report taxi demand by time and location."""
