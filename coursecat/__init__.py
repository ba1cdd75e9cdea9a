"""Course catalogue analytics on Spark.

Landed JSON answers of a training-course catalogue API are flattened into ten raw
tables, compacted to the newest row per key, and modelled into five analytical
tables (courses, course runs, providers, locations and trainers). Every step is a
DataFrame function built from native Spark expressions.
"""

__version__ = "0.1.0"
