"""Spark jobs for wholesalers that take orders from shops over chat.

``abasto.plans`` contains the jobs, each a function of a Spark session and a table location. They are built from
``abasto.operators`` (DataFrame transformations), ``abasto.functions`` (column expressions), ``abasto.sources``
(reading and publishing tables), ``abasto.streaming`` and ``abasto.learning``.
"""
