"""Compositions of operators into whole analyses and jobs."""
