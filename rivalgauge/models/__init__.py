"""Jobs that fit models to traffic or download data. Results are deterministic across runs."""
