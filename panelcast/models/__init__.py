"""Model preparation, training, evaluation and explanation as distributed jobs."""
