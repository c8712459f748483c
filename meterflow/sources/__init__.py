"""Sources and sinks: input tables, the landing-zone audit, report exports."""
