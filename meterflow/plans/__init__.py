"""Jobs that read input tables from a folder and wire operators together."""
