"""DataFrame transformations, organised into one module per topic.

Operators never clean their input implicitly and write no output. Those that need a global
aggregate, such as a quantile, scan their input more than once and document this. Pass them a
DataFrame that is cheap to rescan, usually one returned by :func:`custlens.runtime.materialize`.
"""
