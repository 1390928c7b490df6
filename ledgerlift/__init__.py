"""Record migration and data-quality checks as Spark jobs.

Reads legacy extracts (tables, CSV files, workbooks, JDBC), standardises
headers and identifiers, enriches records from lookup tables, applies
configurable business rules, and produces a load-ready target plus one
rejection log per error kind.
"""

__version__ = "0.1.0"
