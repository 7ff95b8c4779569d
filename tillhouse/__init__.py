"""Order quality and customer analytics for a restaurant chain, built on Apache Spark."""
