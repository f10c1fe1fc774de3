"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator. ``kernels`` contains the executor-side code that some of them use, and
``queries`` applies the operators to a directory of tables. The rest of Reelwise does not depend on this package.
"""
