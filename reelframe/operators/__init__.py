"""Reusable DataFrame operators: ranking, sketches, graph walks and models."""

from reelframe.operators.ranking import cap_per_group, top_k, top_n_per_group

__all__ = ["cap_per_group", "top_k", "top_n_per_group"]
