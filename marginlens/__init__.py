"""marginlens: sales profitability and customer value analytics on Spark.

Every analysis is a DataFrame-in, DataFrame-out transformation built from
Spark's built-in expressions, so the same code runs on a laptop or a cluster.
The package is organised as

* ``sources``    - declared table schemas, loading, cleaning, ingest, storage
* ``functions``  - reusable column expressions and SQL functions
* ``operators``  - panels, period and loss reports, customer metrics, cohorts,
                   data-quality reports and models
* ``plans``      - end-to-end studies, incremental refreshes and job entry points
* ``streaming``  - Structured Streaming versions of the live reports
"""

from marginlens.sources.tables import SalesTables, load_tables

__all__ = ["SalesTables", "load_tables"]
__version__ = "0.1.0"
