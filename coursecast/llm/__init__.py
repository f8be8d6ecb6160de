"""Text corpus preparation for language-model training: archiving, filtering, deduplication, mixing and formatting.

Spark partitions, shuffles and joins the rows. Word hashing runs in NumPy inside each task, on slices of bounded
size. Nothing else in the library depends on this package.
"""
