"""tidewater: a retail data lake on Spark.

Raw till, CRM and catalogue data move through four zones (raw, process,
access, govern).  Every step is a DataFrame transformation, so Catalyst
plans the whole flow and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
