"""marketlens: daily market-data analytics on Spark.

Raw inputs (stored constituent-list pages, price download requests and the bars
they delivered, ticker sets, chart comparison requests) become keyed tables of
companies and prices, technical indicators, chart series and reports.  Every
job is a DataFrame function, so Catalyst plans it and the work scales with the
number of instruments and deliveries.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value inside Python tasks, so
    executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
