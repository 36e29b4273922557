"""Multi-stage jobs composed from the operators: the weekly run and its replay."""
