"""DataFrame-to-DataFrame operators; each is one lazy Spark plan."""
