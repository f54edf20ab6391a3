"""DataFrame -> DataFrame building blocks shared by batch and stream pipelines."""
