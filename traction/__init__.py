"""Product-usage and conversion analytics on Apache Spark.

``traction.plans.queries`` holds the ready-to-run jobs; the operators in
``traction.operators`` compose into new ones.
"""

__version__ = "0.1.0"
