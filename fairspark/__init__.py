"""fairspark: fairness auditing of large tables and model decisions on Apache Spark.

Every operator takes DataFrames and column names and returns a lazy DataFrame,
so one job can audit billions of rows; only group-sized results are ever small.

Subpackages:
    functions  column expressions shared by all operators (rounding, bands, labels)
    sources    readers: current application versions, latest scores, uploaded files
    operators  the audit operators (profile, fairness, proxies, mitigation, models, history)
    plans      ready-made jobs over the loan, census, recidivism and history tables
    streaming  incremental versions of the daily fairness monitors
"""

__version__ = "0.1.0"
