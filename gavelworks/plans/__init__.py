"""Jobs that combine operators with the catalog and external services.

A function whose first argument is `tables` is a transactional step, run as
`catalog.commit(step, ...)`. Its writes are committed atomically.
"""
