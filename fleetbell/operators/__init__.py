"""DataFrame-to-DataFrame transformations.

Operators take no paths and publish no output. Most are lazy; those that reuse an intermediate result
eagerly materialize it to a scratch table on shared storage.
"""
