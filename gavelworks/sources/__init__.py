"""Sources and sinks: table definitions, the persistent catalog and external service adapters."""
