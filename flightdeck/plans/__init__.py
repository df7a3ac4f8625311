"""Jobs that chain operators and write their results: reports, wrangling, model, refresh."""
