"""DataFrame -> DataFrame building blocks of the vehicle jobs."""
