"""Distributed training and scoring."""
