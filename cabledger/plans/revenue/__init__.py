"""Jobs that report on rate codes, tips, refunds and revenue."""
