"""DataFrame building blocks that are resilient to key skew."""
