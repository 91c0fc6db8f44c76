"""Jobs that chain the operators: the study run, stored stages, incremental ingest."""
