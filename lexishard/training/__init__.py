"""Data-parallel training: each shard trains a model replica, and the replicas are averaged."""
