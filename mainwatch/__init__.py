"""Rank water mains by their risk of leaking next year, using Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
boosted-tree classifier, and ``sources`` all I/O. ``plans`` and ``streaming`` compose them into batch and
streaming jobs, and ``queries`` runs each job or report on a directory of tables.
"""

__version__ = "0.1.0"
