"""marketflow: marketplace order analytics on Spark.

Raw marketplace extracts are landed as Bronze tables, cleaned into Silver
tables (one row per business key), modelled as a star schema in Gold (four
dimensions, a calendar and an item-grain fact), checked by a data-quality
gate and queried through named business measures.  Every step is a lazy
DataFrame plan that Catalyst optimises; nothing passes whole through the
driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas batch functions) are
# shipped with the task by value, so executors need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
