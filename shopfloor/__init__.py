"""shopfloor: marketplace-seller operations as Spark DataFrame jobs.

Order documents, status logs, carrier replies, customer message threads, packing
scans, the product catalogue and the settlement ledger become work queues,
label requests and audits, support inboxes, component demand and revenue
reports. Every operator is a function of DataFrames that returns a DataFrame;
``shopfloor.plans`` wires them to tables stored as Parquet.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run on executors (packing-session replay, streaming
# state) are shipped by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
