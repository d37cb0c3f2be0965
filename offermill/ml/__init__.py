"""Purchase model: features, training, scoring, evaluation and experiment tracking."""
