"""Sources and sinks: CSV, JDBC, staging tables and the warehouse."""
