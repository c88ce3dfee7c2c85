"""Read incoming files, relational tables, document exports and web services as DataFrames."""

import sys

from pyspark import cloudpickle

# The few Python helpers that run on executors are all in this package. Pickling them by value ships
# their code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
