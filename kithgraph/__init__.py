"""Relationship-graph analytics on Spark DataFrames."""

from kithgraph.graph import PropertyGraph
from kithgraph.session import build_session
from kithgraph.sources.published import PublishedTable

__all__ = ["PropertyGraph", "PublishedTable", "build_session"]
