"""Campaign propensity on Spark: clean client extracts, score, monitor and deliver contact lists."""

__version__ = "0.1.0"
