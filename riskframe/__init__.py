"""Credit-risk analytics on Spark: profile, build features, train, evaluate and score."""

__version__ = "0.1.0"
