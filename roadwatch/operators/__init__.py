"""Reusable DataFrame operators: filters, windowed aggregates, ordering,
sessions, grid components, sampling and the user window function."""
