"""Spark-native analytics for video-game market data.

The package turns stored web pages (ratings site, sales-chart site) and a
social-post feed into typed tables, then derives rating, sales, hardware and
engagement reports from them. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own DataFrame API, so Catalyst plans the joins,
shuffles and pushdowns; Python runs only inside the page pass that reads HTML.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
