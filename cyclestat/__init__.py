"""cyclestat: bike-share ridership versus daily weather, as Spark jobs.

The library reads raw trip exports and binary weather-station records,
cleans and types them, rolls both up by calendar day, joins the two daily
series and publishes two small keyed views: trip statistics by month and
by weather condition.  Every step is a DataFrame-to-DataFrame function;
I/O sits at the edges in :mod:`cyclestat.sources`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside Spark tasks (Arrow batch parsers, pandas
# helpers) is shipped to executors by value, so the package does not have
# to be installed on every node of the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
