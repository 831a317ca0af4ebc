"""Numeric outlier detection in RDF knowledge graphs on Spark.

The usual entry points are :func:`detect_outliers` and :class:`OutlierJob`;
``kgfence.plans.queries`` holds the named jobs over a folder of tables.
"""

from .plans.pipeline import OutlierJob, detect_outliers

__all__ = ["OutlierJob", "detect_outliers"]
