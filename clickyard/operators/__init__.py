"""DataFrame -> DataFrame building blocks for click-stream jobs."""
