"""Triplemill converts CSV and XML exports to linked data on Spark, with inference and validation.

A graph is a DataFrame with six non-null string columns: ``s, p, o, o_kind, o_dt, o_lang``. The
package consists of DataFrame transformations and the jobs that compose them.
"""

__version__ = "0.1.0"
