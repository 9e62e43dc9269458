"""tripwise: travel-search personalization as Spark DataFrame and Structured Streaming jobs.

Searches and hotel views land from a broker (or as typed tables). Every search is
classified as a business or leisure trip, enriched with the customer's profile,
preferences and the hotel they last viewed before searching, matched against the
hotel catalog at its destination, and answered with an itinerary from a pluggable
text generator. All steps are ``DataFrame -> DataFrame`` functions so that they
compose in batch and on streams.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions run by ``mapInPandas`` and ``applyInPandasWithState`` are pickled on the
    driver; by value, executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
