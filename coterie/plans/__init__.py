"""End-to-end jobs composed of operators, sources and sinks."""
