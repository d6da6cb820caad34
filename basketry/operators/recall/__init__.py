"""Recall rules: low-cost candidate generators for articles that a customer may buy next.

A rule is any function that returns proposals, a DataFrame of (customer_id, article_id,
method, score) in which higher scores are better. Given a weekly History, a rule computes all
weeks in one query plan and also returns a `week` column.
"""
