"""User-to-user similarity.

`vectors` converts ratings to unit vectors, `tiles` partitions their product into tasks of bounded size, and
`kernels` reduces each tile within its task. `pairs`, `neighbors` and `votes` are the operators built on
top. `hits` avoids all-pairs comparisons among the raters of very popular items, and `approximate` handles
queries that need only a subset of the pairs. `items` transposes the search for item-to-item similarity.
"""
