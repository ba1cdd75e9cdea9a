"""Query plans over the catalogue tables: flattening, latest rows, models and reports."""
