"""Jobs that train and apply models on trip data."""
