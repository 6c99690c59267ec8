"""DataFrame -> DataFrame operators: ingest, indicators, labels, panels, models."""
