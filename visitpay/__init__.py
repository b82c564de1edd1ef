"""visitpay: clinical-trial visit payouts on Apache Spark.

Visit lines (one row per spreadsheet line, every cell as text) are typed,
filtered to the lines that are confirmed and not yet sent for payment, and
totalled per doctor, site, study, month, visit type and fee with exact decimal
arithmetic.  The results feed per-doctor statement workbooks, a cover e-mail
text and ZIP archives, all produced on Spark executors, together with a table
of the lines that cannot be paid and why.

Layout:

* ``sources``   -- table readers and the XLSX workbook ingestion job
* ``functions`` -- column expressions: date and fee parsing, text helpers
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``sinks``     -- statement workbook rendering, archives, file writing
* ``plans``     -- end-to-end jobs ``(spark, data_dir, ...) -> DataFrame``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Executors then run the package's UDFs and Arrow functions without having
    it installed; an installed copy works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
