"""Default sizes and weights for the predefined queries."""

from reelsift.config import ModelSettings

_TRAINING_SETTINGS = ModelSettings()

# Candidates per user for training and serving, recommendations per user, and neighbors per movie.
NUM_TRAINING_CANDIDATES = _TRAINING_SETTINGS.num_candidates
NUM_SERVING_CANDIDATES = 100
NUM_RECOMMENDATIONS = 10
NUM_NEIGHBORS = _TRAINING_SETTINGS.num_similar_items

# The hybrid of built-in retrievers, weighted as in the training job, and its component names.
HYBRID_RETRIEVER = _TRAINING_SETTINGS.retriever()
HYBRID_NAMES = ("popularity", "similarity", "svd", "bpr")

# The external retrievers to merge and their weights.
FEED_WEIGHTS = {"trending": 0.20, "covisit": 0.55, "content": 0.15, "editorial": 0.10}

IMPORTED_VECTOR_WIDTH = 32
