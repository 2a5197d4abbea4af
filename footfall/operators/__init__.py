"""DataFrame-to-DataFrame transformations, independent of paths and table names.

Most are lazy. Those that reuse an expensive intermediate result eagerly write it to scratch storage.
"""
