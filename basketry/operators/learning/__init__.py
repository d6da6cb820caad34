"""Distributed training of vectors when neither the data nor the vectors fit on one machine.

Data is split into shards of bounded size, and vectors are stored in a table keyed by id. Each step
sends the vectors to the shards that use them, runs NumPy per shard, and sums the results by id.
"""
