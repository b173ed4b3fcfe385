"""Load, maintain and analyse exports of blog posts on Apache Spark."""

__version__ = "0.1.0"
