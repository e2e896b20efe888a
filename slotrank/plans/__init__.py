"""Jobs that compose the operators: feature tables, validation, end-to-end pipelines and table maintenance."""
