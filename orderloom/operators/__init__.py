"""DataFrame transformations that are independent of table storage.

Most are lazy. Those that estimate a lookup table's size, compute range boundaries or iterate trigger Spark jobs when
called and write intermediate results to the shared scratch directory.

Where a docstring requires a materialized (stored) DataFrame, the input is scanned more than once. Pass one that is read
directly from files, such as a warehouse table or the result of `materialize`.
"""
