"""Early warning of network link saturation on Apache Spark, from raw traffic reports to node risk scores."""

__version__ = "0.1.0"
