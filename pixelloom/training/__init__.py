"""Distributed training: data layout, optimizers, checkpoints and a Spark ML estimator."""
