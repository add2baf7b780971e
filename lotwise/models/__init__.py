"""Jobs that train models on the lots. Each saves its model and any holdout metrics.

The train/test split is by date rather than random, so evaluation matches production use: models
are tested on listings that appeared after the training data.
"""
