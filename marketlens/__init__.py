"""marketlens: Spark-native analytics for daily wholesale market prices.

The package turns landed price, weather, forecast and text feeds into validated observations,
leakage-safe features, model scores, monitoring reports and decision tables, all as Spark
DataFrame, SQL, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value so Python workers on executors can run the
    pandas UDFs without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
