"""armazem: a Spark-native marketplace order warehouse.

Raw order, line, payment, review, customer, seller, product, location and
category sources are reconciled into a validated layer, loaded into a star
schema (in full or incrementally), audited for data quality and queried with
OLAP reports, all as DataFrame plans that Catalyst optimises.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
