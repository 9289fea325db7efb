"""Jobs that report on taxi speed and traffic congestion."""
