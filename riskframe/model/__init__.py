"""The default-risk model: feature manifest, input preparation, training and persistence."""
