"""Ranking models: a boosted classifier, a LambdaMART ranker and a neural scorer."""
