"""Sources and sinks: game documents, live snapshots, CSV shot files, model registry."""
