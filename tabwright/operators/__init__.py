"""DataFrame transformations that take column names as parameters.

Operators that learn from data are small immutable classes with ``fit`` and ``transform``: ``fit`` runs Spark jobs on
its input, usually the train split, and ``transform`` applies the fitted result to any DataFrame. Null and NaN are both
treated as missing.

Four modules provide the scalable primitives for the rest: ``ordering`` (ranking without a single-partition sort),
``quantiles`` (exact quantiles in bounded memory), ``lookup`` (skew-tolerant joins) and ``neighbours`` (exact
nearest-neighbour search without a cross join).
"""
