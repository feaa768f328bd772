"""Entry points for every report and job, each taking a SparkSession and a data folder.

The data folder is treated as read-only. Jobs write to a new scratch folder under the cluster's shared
folder and return the data they wrote. Each module has a `_sql` counterpart with an independent reference
implementation in DuckDB SQL, which the tests compare against.
"""
