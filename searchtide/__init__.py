"""Search-interest analytics on Spark: layered refreshes, quality audits, reports and models."""

from searchtide.keywords import MARKETING, Keyword, Keywords

__all__ = ["MARKETING", "Keyword", "Keywords"]
__version__ = "0.1.0"
