"""Access to source tables, external files and shared output directories."""
