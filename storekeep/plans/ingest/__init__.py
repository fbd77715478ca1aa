"""Jobs that move tables between databases, files and the raw layer."""
