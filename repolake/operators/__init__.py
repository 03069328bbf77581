"""Reusable DataFrame operators: incremental loads, checks, rankings, graph
iterations and heavy-hitter summaries."""
