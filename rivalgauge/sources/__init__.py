"""Sources and sinks: input tables, output folders, CSV datasets, shards and the traffic service."""
