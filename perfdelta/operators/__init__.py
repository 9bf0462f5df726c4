"""General-purpose distributed operators that Spark does not provide, with no benchmark-specific logic."""
