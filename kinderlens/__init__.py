"""Membership and usage reporting on Spark.

kinderlens turns the exported tables of a childcare-center service (centers,
user accounts, admin/teacher/parent roles, employments, enrollments, push
devices and a daily activity log) into the service's monthly reports, plus the
commerce extracts of its print shop, as lazy Spark DataFrames.

Layout:
    config      report parameters and their defaults
    schemas     declared schemas of the exported tables
    sources     readers of the exported tables and the activity log
    sinks       dated snapshots, bulk-format NDJSON export
    functions   column expressions (dates, money, labels)
    operators   DataFrame building blocks (ordered dedup, top-k, numbering)
    plans       the extracts and reports themselves
    streaming   incremental ingestion and counting over the activity log
    jobs        one callable per report: (spark, table_root) -> DataFrame
    session     recommended Spark settings and the shared work folder
    __main__    command line: python -m kinderlens <job> <table_root>
"""

from kinderlens.config import ReportSettings

__all__ = ["ReportSettings"]
