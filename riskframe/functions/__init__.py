"""Row-level expressions.

These functions take and return Spark SQL strings, for use in ``selectExpr``, ``where`` and
``expr``. A feature table has hundreds of columns, and a SQL string needs one Py4J call per
expression, whereas a ``Column`` tree needs dozens.
"""
