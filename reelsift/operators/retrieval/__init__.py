"""First-stage retrieval: generate a short list of unseen candidate movies for each user.

A retriever holds hyperparameters. Its ``fit`` method returns a model, whose ``lists`` method takes the
target users' histories and returns one row per user with that user's top movies and their scores.
"""
