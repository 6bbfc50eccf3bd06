"""Sources and sinks: landed tables, envelope files, feed lines, result files, topic writers."""
