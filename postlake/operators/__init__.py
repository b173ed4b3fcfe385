"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, ``posts`` has the raw export schema and is not deduplicated. The data
may be heavily skewed on any blog, user, language or post key, so operators pre-aggregate before
shuffling, and use the ``joins`` and ``grouping`` helpers where that is not possible.
"""
