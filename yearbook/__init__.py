"""Build, validate, publish and analyse panels of yearly statistical indicators on Spark."""

__version__ = "0.1.0"
