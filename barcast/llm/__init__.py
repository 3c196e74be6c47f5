"""Operators that prepare a text corpus for training language models.

Operators select only their required columns, so extra input columns never cause name collisions.
Null text is treated as empty. Texts are processed whole, and task memory scales with the longest
single text rather than with partition size.
"""
