"""Sources and sinks: input tables, dumps, the message log and keyed tables."""
