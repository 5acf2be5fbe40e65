"""Jobs that modify or publish tables.

A request job is a function ``(hotel, requests) -> Changes``. Its result is equivalent to processing
the requests sequentially in ``seq`` order. It commits nothing itself; ``run_job`` does that.
"""
