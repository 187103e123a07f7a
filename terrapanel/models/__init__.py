"""Model fitting and explanation as Spark jobs: rows stay on the executors, only
model-sized state (Gram matrices, centroids, trees) reaches the driver."""
