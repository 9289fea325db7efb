"""Jobs that orchestrate and time the other jobs and record their runs."""
